"""Algorithms on a directed graph given as an edge list of `source` and `target` ids.

Each iteration is a few joins and aggregations checkpointed to the shared folder, so lineage stays
short and a lost executor costs at most one iteration. There is no depth limit: the loops run to
convergence, and they shorten chains geometrically rather than traverse them edge by edge.
"""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import expr, lit

from packyard.operators.joins import null_safe_join, lookup
from packyard.sources.folders import (
    IterationCheckpoint,
    AppendOnlyScratchTable,
    materialize,
)


def propagate_labels(labels: DataFrame, edges: DataFrame) -> DataFrame:
    """Return the shortest `distance` from each label to each `node`, weighting edges by `length`.

    `labels` has a `node` and an initial `distance`; its other columns identify the label. Only
    reachable nodes are returned, and each iteration expands only the rows the last one improved.

    Each iteration also adds shortcut edges spanning twice as many hops as the last, at most two per
    node. They represent real paths, so they affect only the iteration count, not the distances.
    """
    keys = [name for name in labels.columns if name != "distance"]
    grouped_edges = edges.filter("source <> target").groupBy("source", "target")
    null_direction = lit(None).cast("boolean").alias("upwards")
    all_edges = AppendOnlyScratchTable(
        grouped_edges.agg(F.min("length").alias("length")).select("*", null_direction),
        "ways",
    )
    distances = AppendOnlyScratchTable(
        labels.groupBy(*keys).agg(F.min("distance").alias("distance")), "reached"
    )

    frontier = distances.read()
    shortcuts = _build_chain_links(all_edges.read())
    doublings_left = all_edges.read().count().bit_length()
    while True:
        candidates = frontier.withColumnRenamed("node", "source").join(
            all_edges.read(), "source"
        )
        frontier = distances.add(
            candidates.withColumnRenamed("target", "node")
            .selectExpr(*keys, "distance + length AS offer")
            .unionByName(distances.read(), allowMissingColumns=True)
            .groupBy(*keys)
            .agg(F.min("offer").alias("offer"), F.min("distance").alias("best"))
            .filter("offer < best OR best IS NULL")
            .selectExpr(*keys, "offer AS distance")
        )
        if frontier.isEmpty():
            break
        if doublings_left:
            shortcuts = all_edges.add(_double_links(shortcuts))
            doublings_left = 0 if shortcuts.isEmpty() else doublings_left - 1
    return distances.read().groupBy(*keys).agg(F.min("distance").alias("distance"))


def connected_components(edges: DataFrame) -> DataFrame:
    """Return a `component` label for each `node` connected to another, ignoring edge direction.

    Uses local contraction (Lacki, Mirrokni and Wlodarczyk, 2018): every node is merged into the
    node with the smallest hash within two hops, and the next iteration runs on the contracted
    graph. The graph shrinks by a constant factor per iteration, regardless of its topology.
    """
    levels = []
    with IterationCheckpoint() as checkpoint:
        current_edges = checkpoint.store(_distinct_undirected_edges(edges))
        while not current_edges.isEmpty():
            groups = materialize(
                _assign_local_groups(current_edges, seed=len(levels)), "groups"
            )
            levels.append(groups)
            for endpoint in ("source", "target"):
                endpoint_groups = groups.selectExpr(
                    f"node AS {endpoint}", f"component AS {endpoint}_group"
                )
                current_edges = lookup(
                    current_edges, endpoint_groups, endpoint, how="inner"
                )
            contracted_edges = current_edges.selectExpr(
                "source_group AS source", "target_group AS target"
            )
            current_edges = checkpoint.store(
                _distinct_undirected_edges(contracted_edges)
            )

    labels = (
        levels.pop() if levels else current_edges.toDF("node", "component").limit(0)
    )
    for groups in reversed(levels):
        merged = lookup(groups, labels.toDF("component", "merged_into"), "component")
        labels = merged.selectExpr(
            "node", "coalesce(merged_into, component) AS component"
        )
    return labels


def accumulate_downstream(amounts: DataFrame, edges: DataFrame) -> DataFrame:
    """Propagate each node's `amount` through a DAG, scaled by each edge's `share`.

    `amounts` has one row per `node` and must cover every edge endpoint. The result has each node's
    `amount` including upstream contributions, and its `depth`, the most edges on any path into it.

    A node is a sum of terms: a resolved amount, and a share of each unresolved source. An iteration
    substitutes every node with at most one unresolved source into its targets' terms. This halves
    chains and never adds unresolved terms, so a high-degree node causes no row explosion. Resolved
    nodes then leave the working set, so later iterations process only the deep part of the graph.
    """
    initial_terms = amounts.selectExpr(
        "node", "bigint(NULL) AS source", "double(amount) factor", "0L depth"
    )
    resolved = AppendOnlyScratchTable(
        initial_terms.selectExpr("node", "factor AS amount", "depth").limit(0),
        "settled",
    )
    with IterationCheckpoint() as terms_checkpoint, IterationCheckpoint() as expansions_checkpoint:
        terms = terms_checkpoint.store(
            initial_terms.union(
                edges.selectExpr("target", "source", "double(share)", "1L")
            )
        )
        while not terms.isEmpty():
            expansions = expansions_checkpoint.store(_find_expansions(terms))
            resolved_expansions = expansions.filter("unsettled = 0")
            newly_resolved = resolved.add(
                resolved_expansions.selectExpr(
                    "source node", "settled_factor amount", "settled_depth depth"
                )
            )
            # Substitute resolved nodes last, as halving a chain may add new references to them.
            terms = terms_checkpoint.store(
                lookup(terms, newly_resolved, "node", how="left_anti")
                .transform(_substitute_expansions, expansions.filter("unsettled = 1"))
                .transform(_substitute_expansions, resolved_expansions)
                .groupBy("node", "source")
                .agg(F.sum("factor").alias("factor"), F.max("depth").alias("depth"))
            )
    return resolved.read()


def _build_chain_links(edges: DataFrame) -> DataFrame:
    """Select two incoming edges per node: from the closest lower id and the closest higher id.

    If only one direction exists, it is used for both, so a simple chain is followed in any id order.
    """
    sort_key = "struct((source < target) <> upwards, abs(double(source) - target), source, length)"
    return (
        edges.withColumn("upwards", expr("explode(array(true, false))"))
        .groupBy("target", "upwards")
        .agg(expr(f"min({sort_key}) AS link"))
        .selectExpr("link.source", "target", "link.length", "upwards")
    )


def _double_links(links: DataFrame) -> DataFrame:
    """Join each link to its predecessor with the same `upwards` flag (pointer doubling)."""
    predecessors = links.selectExpr(
        "source AS start", "target AS source", "length AS lead", "upwards"
    )
    return (
        null_safe_join(links, predecessors, ["source", "upwards"])
        .filter("start <> target")
        .selectExpr("start AS source", "target", "lead + length AS length", "upwards")
    )


def _find_expansions(terms: DataFrame) -> DataFrame:
    """Return one row per `source` node whose own terms have at most one unresolved source."""
    return (
        terms.groupBy("node")
        .agg(
            expr("count(source) AS unsettled"),
            expr("max(IF(source IS NULL, factor, NULL)) AS settled_factor"),
            expr("max(IF(source IS NULL, depth, NULL)) AS settled_depth"),
            expr("max(source) AS next_source"),
            expr("max_by(factor, source) AS next_factor"),
            expr("max_by(depth, source) AS next_depth"),
        )
        .filter("unsettled <= 1")
        .withColumnRenamed("node", "source")
    )


def _substitute_expansions(terms: DataFrame, expansions: DataFrame) -> DataFrame:
    """Replace each term whose source has an expansion with that source's own terms."""
    stack_sql = """stack(3,
        unsettled IS NULL, source,      factor,                  depth,
        unsettled >= 0,    NULL,        factor * settled_factor, depth + settled_depth,
        unsettled = 1,     next_source, factor * next_factor,    depth + next_depth
    ) AS (applies, source, factor, depth)"""
    expanded = lookup(terms, expansions, "source", "node").selectExpr("node", stack_sql)
    return expanded.filter("applies").drop("applies")


def _assign_local_groups(edges: DataFrame, seed: int) -> DataFrame:
    """Assign each node to the node with the smallest hash within two hops."""
    endpoints_sql = "explode(array(source, target))"
    neighbours = edges.selectExpr("*", f"{endpoints_sql} AS node").selectExpr(
        "node", f"{endpoints_sql} AS neighbour"
    )

    def select_min_hash(candidates: DataFrame, column: str) -> DataFrame:
        component = expr(f"min_by({column}, xxhash64({column}, {seed})) AS component")
        return candidates.groupBy("node").agg(component)

    one_hop_labels = select_min_hash(neighbours, "neighbour").toDF("neighbour", "pick")
    return select_min_hash(
        lookup(neighbours, one_hop_labels, "neighbour", how="inner"), "pick"
    )


def _distinct_undirected_edges(edges: DataFrame) -> DataFrame:
    undirected = edges.filter("source <> target").selectExpr(
        "least(source, target) AS source", "greatest(source, target) AS target"
    )
    return undirected.distinct()
