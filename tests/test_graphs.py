"""Tests for graph operators against brute-force results on long chains, cycles and hubs."""

import random
from collections import Counter, defaultdict
from pathlib import Path
from urllib.parse import urlparse

import pyarrow.parquet as pq
import pytest

from packyard.operators import graph
from packyard.operators.reach import Reachability
from packyard.plans.production import queries, tracing
from packyard.sources import folders
from tests.support import make_line, make_pack, values

EDGE_SCHEMA = "source long, target long"


def generate_random_edges(seed, num_nodes, num_edges):
    rng = random.Random(seed)
    return [
        (rng.randrange(num_nodes), rng.randrange(num_nodes)) for _ in range(num_edges)
    ]


def compute_bfs_distances(start_nodes, edges):
    """Return the shortest distance to each reachable node using breadth-first search."""
    distances, frontier, depth = {}, set(start_nodes), 0
    while frontier:
        distances.update(dict.fromkeys(frontier, depth))
        frontier = {target for source, target in edges if source in frontier} - set(
            distances
        )
        depth += 1
    return distances


@pytest.fixture
def written(monkeypatch):
    """Record the path and row count of each intermediate table, in write order."""
    row_counts = {}
    original_write = folders.write_and_read

    def write_and_record(df, path):
        stored_df = original_write(df, path)
        table_dir = Path(urlparse(path).path)
        row_counts[table_dir] = sum(
            pq.read_metadata(file).num_rows for file in table_dir.glob("*.parquet")
        )
        return stored_df

    monkeypatch.setattr(folders, "write_and_read", write_and_record)
    return row_counts


def count_iterations(written_paths, prefix):
    return sum(path.parent.name.startswith(prefix) for path in written_paths)


def test_labels_propagate_through_cycles_and_long_chain(spark, written):
    edges = generate_random_edges(1, 30, 45) + [(n, n + 1) for n in range(29, 130)]
    result_df = graph.propagate_labels(
        spark.range(131).selectExpr("id AS mark", "id AS node", "0L AS distance"),
        spark.createDataFrame([*edges, (1, None)], EDGE_SCHEMA).selectExpr(
            "*", "1L AS length"
        ),
    )
    assert values(result_df) == sorted(
        (source, target, distance)
        for source in range(131)
        for target, distance in compute_bfs_distances([source], edges).items()
    )
    assert count_iterations(written, "reached") <= 12


def test_connected_components_on_random_chain_and_star_graphs(spark, written):
    edges = generate_random_edges(2, 200, 110)
    edges += [(n + 1, n) for n in range(1000, 1300)] + [
        (-1, n) for n in range(2000, 2200)
    ]
    components = defaultdict(set)
    for node, label in graph.connected_components(
        spark.createDataFrame(edges, EDGE_SCHEMA)
    ).collect():
        components[label].add(node)

    undirected_edges = edges + [(target, source) for source, target in edges]
    assert all(
        nodes == set(compute_bfs_distances([min(nodes)], undirected_edges))
        for nodes in components.values()
    )
    assert set().union(*components.values()) == {
        a for a, b in undirected_edges if a != b
    }
    assert count_iterations(written, "groups") <= 8


def test_amounts_accumulate_through_dag_and_long_chain(spark, written):
    pairs = {
        (min(pair), max(pair))
        for pair in generate_random_edges(3, 25, 50)
        if pair[0] != pair[1]
    }
    edges = [(a, b, (a + b) % 5 / 4) for a, b in pairs] + [
        (n, n + 1, 1.0) for n in range(24, 300)
    ]
    amounts = {node: float(node % 7) for node in range(301)}
    depths = Counter()
    result_df = graph.accumulate_downstream(
        spark.createDataFrame(amounts.items(), "node long, amount double"),
        spark.createDataFrame(edges, f"{EDGE_SCHEMA}, share double"),
    )
    for source, target, share in sorted(edges):
        amounts[target] += share * amounts[source]
        depths[target] = max(depths[target], depths[source] + 1)
    assert values(result_df) == [
        (node, pytest.approx(amounts[node]), depths[node]) for node in amounts
    ]
    assert count_iterations(written, "settled") <= 13


def test_later_iterations_write_only_deep_subgraph_and_delete_stale_checkpoints(
    spark, written
):
    deep_edges = [
        (a, b, 0.5) for a in range(10) for b in (a // 2 * 2 + 2, a // 2 * 2 + 3)
    ]
    shallow_edges_df = spark.range(100, 20_000, 2).selectExpr(
        "id AS source", "id + 1 AS target", "1D share"
    )
    result_df = graph.accumulate_downstream(
        spark.range(20_000).selectExpr("id AS node", "1 AS amount"),
        shallow_edges_df.union(
            spark.createDataFrame(deep_edges, shallow_edges_df.schema)
        ),
    )
    assert values(result_df.filter("node IN (11, 101)")) == [(11, 6, 5), (101, 2, 1)]
    assert result_df.count() == 20_000
    counts_after_two_iterations = list(written.values())[8:]
    assert len(counts_after_two_iterations) >= 9 and max(
        counts_after_two_iterations
    ) <= 12 + len(deep_edges)
    assert all(
        path.parent.name.startswith("settled") for path in written if path.exists()
    )


@pytest.mark.parametrize("hub_degree", [1000, 20, 5])
def test_reachability_is_independent_of_hub_threshold(spark, hub_degree):
    edges = generate_random_edges(4, 60, 70)
    edges += (
        [(n, 0) for n in range(5, 20)] + [(0, n) for n in range(18, 35)] + [(70, 71)]
    )
    seed_labels = [(node, node % 9 + 1) for node in (*range(0, 60, 2), 70, 80)]
    sales = [(node, node % 3, node % 9 + 1, 1 + node % 2) for node in range(90)]
    reachability = Reachability(
        spark.createDataFrame(edges, EDGE_SCHEMA),
        spark.createDataFrame(seed_labels, "node long, mark long"),
        hub_degree,
    )

    expected_per_node = Counter()
    expected_per_label = Counter()
    expected_same_label = Counter()
    for label in range(1, 10):
        distances = compute_bfs_distances(
            [node for node, seed_label in seed_labels if seed_label == label], edges
        )
        expected_per_node.update(
            {(node, distance): label for node, distance in distances.items()}
        )
        for node, buyer, sale_label, packs in (
            row for row in sales if row[0] in distances
        ):
            expected_per_label[label, buyer, distances[node]] += packs
            expected_same_label[label, distances[node]] += packs * (sale_label == label)

    def to_counter(df):
        return Counter({tuple(row[:-1]): row[-1] for row in df.collect()})

    sales_df = spark.createDataFrame(
        sales, "node long, buyer long, mark long, packs long"
    )
    assert to_counter(reachability.per_node("mark")) == expected_per_node
    assert (
        to_counter(reachability.per_mark(sales_df, ["buyer"], ["packs"]))
        == expected_per_label
    )
    assert (
        to_counter(reachability.per_mark(sales_df, ["mark"], ["packs"]))
        == expected_same_label
    )


def trace_job_origins(spark, written_row_counts, source_jobs_df, transfers_df):
    """Return origins per job, given the jobs that consume a purchased pack and the job transfers.

    Also assert that no intermediate table exceeds ten times the input row count.
    """
    packs_df = source_jobs_df.selectExpr(
        "bigint(NULL) AS made_by", "id AS used_by"
    ).union(transfers_df)
    packs_df = packs_df.selectExpr(
        "*",
        "made_by AS product_id",
        "made_by IS NULL AS is_purchased",
        "IF(made_by IS NULL, used_by, NULL) AS purchase_contract_row_id",
        "bigint(NULL) AS shipment_id",
    )
    origins_df = tracing.trace_pack_origins(packs_df).distinct()
    assert max(written_row_counts.values()) <= 10 * packs_df.count()
    return origins_df


def test_hubs_do_not_cross_join_upstream_and_downstream_nodes(spark, written):
    upstream_df = spark.range(100_000)
    hub_expr = "-1 - id DIV 1000"
    downstream_expr = "id + 100000"
    transfers_df = upstream_df.selectExpr(
        f"stack(3, id, {hub_expr}, {hub_expr}, {downstream_expr}, {downstream_expr}, NULL)"
    )
    origins_df = trace_job_origins(spark, written, upstream_df, transfers_df).drop(
        "product_id"
    )
    assert values(origins_df.groupBy(*origins_df.columns).count()) == [
        (1, 1, 1, 1, 100_000),
        (1000, 1000, 2, 2, 100),
        (1000, 1000, 3, 3, 100_000),
    ]


SHUFFLED_IDS = [0, *random.Random(5).sample(range(1, 2000), 1999)]


@pytest.mark.parametrize(
    "edges",
    [
        list(zip(SHUFFLED_IDS, SHUFFLED_IDS[1:])),
        [
            (n, target)
            for n in range(800)
            for target in (n + 1, random.Random(n).randint(0, n))
        ],
    ],
    ids=["chain", "rework"],
)
def test_deep_lineage_is_traced_with_bounded_iterations_and_table_sizes(
    spark, written, edges
):
    origins_df = trace_job_origins(
        spark, written, spark.range(1), spark.createDataFrame(edges, EDGE_SCHEMA)
    )
    distances = compute_bfs_distances([0], edges)
    assert values(origins_df) == sorted(
        {(job, 1, 1, distances[job] + 1, distances[job] + 1) for job, _ in edges}
    )
    assert count_iterations(written, "reached") <= 16


def make_produced_pack(pack_id, by, into=None, **fields):
    return {
        "id": pack_id,
        "processing_work_id_out": by,
        "processing_work_id_in": into,
        **fields,
    }


@pytest.fixture
def workshop(extracts):
    """Create extracts with a rework cycle.

    Job 1 consumes two purchased packs. One of its outputs feeds job 2, and one of job 2's
    outputs is reworked in job 1.
    """
    return extracts(
        contract_delivery=[make_line(1, price_m3=100)],
        product=[
            make_pack(1, volume=1, processing_work_id_in=1),
            make_pack(2, volume=3, processing_work_id_in=1),
            make_produced_pack(3, by=1, into=2, volume=3),
            make_produced_pack(4, by=1, volume=1),
            make_produced_pack(5, by=2, into=1, volume=-1),
            make_produced_pack(6, by=2),
            make_produced_pack(7, by=9, into=9),
        ],
    )


def test_rework_does_not_double_count_origins(spark, workshop):
    assert values(queries.pack_origins(spark, workshop)) == [
        (3, 2, 1, 1, 1),
        (4, 2, 1, 1, 1),
        (5, 2, 1, 2, 2),
        (6, 2, 1, 2, 2),
        (7, 0, 0, None, None),
    ]


def test_cost_is_allocated_by_volume_or_equally_and_excludes_rework(spark, workshop):
    assert values(queries.material_cost_rollup(spark, workshop)) == [
        (3, 1, 300),
        (4, 1, 100),
        (5, 2, 150),
        (6, 2, 150),
        (7, 1, 0),
    ]
