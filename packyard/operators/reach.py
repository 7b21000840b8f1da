"""Label reachability in a directed graph, without materializing the transitive closure.

A mark is a label, such as a supplier, that is assigned to nodes and reaches those nodes and all
their descendants. Enumerating (mark, node) pairs blows up at a hub (a high-degree node), where
everything upstream is paired with everything downstream, so propagation stops at hubs. Nodes at
the same distances from the same upstream hubs share one list of the marks inherited through those
hubs, and each node stores only its delta from that shared list.

Deltas are signed: a mark that reaches a node by a shorter path than in its shared list is recorded
as -1 at the shared distance and +1 at the true distance, so sums over both lists are exact.
The choice of hubs affects only performance, never the result.
"""

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, expr, lit, pmod

from packyard.operators.graph import propagate_labels
from packyard.operators.joins import null_safe_join, lookup
from packyard.sources.folders import materialize

# A node with at least this many edges and marks combined is a hub. The hub count is not capped.
MIN_HUB_DEGREE = 64


class Reachability:
    """Index of the shortest `distance`, in edges, from each mark to each node it reaches.

    `marks` has a `node` column; its other columns identify the mark and must be non-null.
    """

    def __init__(
        self, edges: DataFrame, marks: DataFrame, hub_degree: int = MIN_HUB_DEGREE
    ):
        self._mark = [name for name in marks.columns if name != "node"]
        distinct_edges = materialize(
            edges.filter("source <> target").distinct(), "links"
        )
        hubs = materialize(_find_hubs(distinct_edges, marks, hub_degree), "hubs")

        # One traversal covers marks and hubs: a hub stops incoming labels and propagates its own id.
        tagged_edges = lookup(
            distinct_edges, hubs.selectExpr("hub AS source", "hub"), "source"
        )
        hub_seeds = tagged_edges.filter("hub IS NOT NULL").selectExpr(
            "target node", "hub", "1L distance"
        )
        seeds = marks.selectExpr("*", "0L AS distance").unionByName(
            hub_seeds, allowMissingColumns=True
        )
        non_hub_edges = tagged_edges.filter("hub IS NULL").selectExpr(
            "source", "target", "1L length"
        )
        propagated = materialize(propagate_labels(seeds, non_hub_edges), "reach")

        direct_marks = propagated.filter("hub IS NULL").select(
            "node", *self._mark, "distance"
        )
        hub_paths = propagated.filter("hub IS NOT NULL").selectExpr(
            "hub AS source", "node AS target", "distance AS length"
        )
        self._share_below(hubs, hub_paths, direct_marks)

    def per_node(self, *amounts: str) -> DataFrame:
        """Sum the given mark columns per `node` and `distance` over the marks reaching the node."""
        signed_sums = [expr(f"sum(sign * {name}) AS {name}") for name in amounts]
        inherited = self._members.join(
            self._shared.groupBy("list_id", "distance").agg(*signed_sums), "list_id"
        )
        combined_df = self._own.select("node", "distance", "sign", *amounts).union(
            inherited.selectExpr("node", "distance", "1", *amounts)
        )
        return combined_df.groupBy("node", "distance").agg(*signed_sums)

    def per_mark(
        self, df: DataFrame, keys: Sequence[str], amounts: Sequence[str]
    ) -> DataFrame:
        """Sum `amounts` per mark, `keys` and `distance` over the rows reachable from each mark.

        `df` must have a `node` column. Any mark columns in `keys` become additional join keys, so
        a row counts only towards the matching mark.
        """
        mark_keys = [name for name in self._mark if name in keys]
        group_cols = [
            *self._mark,
            *(key for key in keys if key not in mark_keys),
            "distance",
        ]
        columns = [*group_cols, "sign", *amounts]

        def sum_by(input_df: DataFrame, id_col: str) -> DataFrame:
            return input_df.groupBy(id_col, *keys).agg(
                *(F.sum(name).alias(name) for name in amounts)
            )

        # One shared list may hold most marks, so salt the join to spread each list over all cores.
        num_salts = 1 if mark_keys else df.sparkSession.sparkContext.defaultParallelism
        salted_lists = self._shared.withColumn(
            "hand", pmod(F.hash(*self._mark), lit(num_salts))
        )
        list_totals = sum_by(lookup(df, self._members, "node", how="inner"), "list_id")
        list_totals = list_totals.join(
            salted_lists.select("list_id", "hand").distinct(), "list_id"
        )

        matched_df = self._own.join(sum_by(df, "node"), ["node", *mark_keys]).select(
            *columns
        )
        matched_df = matched_df.union(
            salted_lists.join(list_totals, ["list_id", "hand", *mark_keys]).select(
                *columns
            )
        )
        return matched_df.groupBy(*group_cols).agg(
            *(expr(f"sum(sign * {a}) AS {a}") for a in amounts)
        )

    def _share_below(
        self, hubs: DataFrame, hub_paths: DataFrame, direct_marks: DataFrame
    ) -> None:
        """Build the shared mark lists and each node's signed delta from its shared list.

        `hub_paths` holds the paths from a hub to a node that pass through no other hub.
        """
        inter_hub_paths = lookup(
            hub_paths, hubs.toDF("target"), "target", how="left_semi"
        )
        hub_marks = propagate_labels(
            lookup(direct_marks, hubs.toDF("node"), "node", how="left_semi"),
            inter_hub_paths,
        )

        hub_distances = lookup(
            hub_paths, hubs.toDF("target"), "target", how="left_anti"
        ).union(hubs.selectExpr("hub", "hub", "0L"))
        # A node can have any number of upstream hubs, so identify its paths by a 128-bit digest.
        digests = hub_distances.groupBy(col("target").alias("node")).agg(
            expr("bit_xor(xxhash64(source, length)) AS low"),
            expr("bit_xor(xxhash64(length, source, 1)) AS high"),
        )
        list_ids = digests.groupBy("low", "high").agg(F.min("node").alias("list_id"))
        members = null_safe_join(digests, list_ids, ["low", "high"]).select(
            "node", "list_id"
        )
        self._members = materialize(members, "reach")

        representatives = self._members.filter("node = list_id").selectExpr(
            "node AS target", "list_id"
        )
        shared_lists = (
            lookup(hub_distances, representatives, "target", how="inner")
            .join(hub_marks.withColumnRenamed("node", "source"), "source")
            .groupBy("list_id", *self._mark)
            .agg(expr("min(distance + length) AS distance"), lit(1).alias("sign"))
        )
        self._shared = materialize(shared_lists, "reach")

        inherited = self._shared.selectExpr(
            "list_id", *self._mark, "distance AS inherited"
        )
        self._own = (
            lookup(
                direct_marks.withColumnRenamed("distance", "direct"),
                self._members,
                "node",
            )
            .join(inherited, ["list_id", *self._mark], "left")
            .filter("inherited IS NULL OR direct < inherited")
            .selectExpr(
                "node",
                *self._mark,
                "stack(2, direct, 1, inherited, -1) (distance, sign)",
            )
            .filter("distance IS NOT NULL")
        )


def _find_hubs(edges: DataFrame, marks: DataFrame, hub_degree: int) -> DataFrame:
    endpoints = edges.selectExpr("explode(array(source, target)) AS hub")
    degrees = endpoints.union(marks.distinct().select("node")).groupBy("hub").count()
    return degrees.filter(col("count") >= hub_degree).select("hub")
