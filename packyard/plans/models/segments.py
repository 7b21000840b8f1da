"""Cluster suppliers by the lateness and variability of their first arrivals.

Uses k-means, initialised from the baseline a buyer would use: equal-sized buckets by mean delay.
Each iteration can only improve on that baseline, and no random seed is needed. Spark ML's KMeans
does not accept initial centroids, and its result depends on how the input is partitioned.
"""

from math import inf

from pyspark.sql import DataFrame, Row
from pyspark.sql.functions import array, col, count, expr, lit

from packyard.operators.ordered import add_row_numbers
from packyard.sources.folders import materialize

FEATURE_COLUMNS = ("mean_delay", "delay_stddev", "late_share")
NUM_SEGMENTS = 3
MIN_LINES = 3

# Stop when an iteration reduces the sum of squared distances by less than this fraction.
MIN_IMPROVEMENT = 0.005

# Round centroids so that reruns match regardless of floating-point summation order.
CENTROID_DECIMALS = 10

Centroids = list[list[float]]


def build_supplier_profiles(lines: DataFrame, min_lines: int = MIN_LINES) -> DataFrame:
    """Compute the mean, standard deviation and late share of `delay` per supplier.

    Suppliers with fewer than `min_lines` arrived lines are excluded. The statistics use exact
    integer sums, so suppliers with the same delays get identical values.
    """
    delay_expr = "CAST(delay AS decimal(7,0))"
    scaled_variance = f"count(*) * sum({delay_expr} * {delay_expr}) - sum({delay_expr}) * sum({delay_expr})"
    return (
        lines.filter("supplier_id IS NOT NULL AND delay IS NOT NULL")
        .groupBy("supplier_id")
        .agg(
            count("*").alias("arrived_lines"),
            expr("sum(delay) / count(*) AS mean_delay"),
            expr(f"sqrt(double({scaled_variance}) / pow(count(*), 2)) AS delay_stddev"),
            expr("count_if(delay > 0) / count(*) AS late_share"),
        )
        .filter(f"arrived_lines >= {min_lines}")
    )


def segment_suppliers(
    profiles: DataFrame, num_segments: int = NUM_SEGMENTS
) -> DataFrame:
    """Add a `segment` column, numbered from 1 in order of increasing mean delay.

    Every segment is populated if there are enough distinct profiles.
    """
    # Rank all suppliers under one constant key, materialized so that Spark cannot constant-fold it.
    materialized = materialize(
        profiles.withColumn("everyone", lit(0)), "supplier-profiles"
    )
    if materialized.isEmpty():
        return materialized.selectExpr(*profiles.columns, "1 AS segment")
    points = _standardise_features(materialized)
    centroids, clusters = _fit_k_means(points, num_segments)
    sorted_clusters = sorted(clusters, key=lambda cluster: cluster.centre)
    when_clauses = " ".join(
        f"WHEN {row.cluster} THEN {n}" for n, row in enumerate(sorted_clusters, start=1)
    )
    return _assign_clusters(points, centroids).selectExpr(
        *profiles.columns, f"CASE cluster {when_clauses} END AS segment"
    )


def _fit_k_means(points: DataFrame, k: int) -> tuple[Centroids, list[Row]]:
    """Run k-means to convergence and return the final centroids and cluster summaries."""
    next_centroids = [
        cluster.centre
        for cluster in _summarize_clusters(_split_into_quantiles(points, k))
    ]
    previous_cost, seen_centroids = inf, []
    while next_centroids not in seen_centroids:
        seen_centroids.append(centroids := next_centroids)
        clusters = _summarize_clusters(_assign_clusters(points, centroids))
        cost = sum(cluster.cost for cluster in clusters)
        next_centroids = [cluster.centre for cluster in clusters]
        splittable = [
            cluster
            for cluster in clusters
            if cluster.least_point < cluster.greatest_point
        ]
        if len(clusters) < k and splittable:
            cluster_to_split = max(splittable, key=lambda cluster: cluster.cost)
            next_centroids.remove(cluster_to_split.centre)
            next_centroids += [
                cluster_to_split.least_point,
                cluster_to_split.greatest_point,
            ]
            cost = inf
        elif (
            cost >= previous_cost * (1 - MIN_IMPROVEMENT) or next_centroids == centroids
        ):
            return centroids, clusters
        previous_cost = cost
    raise RuntimeError("the supplier segments do not settle")


def _standardise_features(profiles: DataFrame) -> DataFrame:
    """Add `point`, an array of feature z-scores. Constant features are set to 0."""
    feature_stats = profiles.selectExpr(
        *(
            f"struct(avg({name}), stddev_pop({name}), min({name}) < max({name}))"
            for name in FEATURE_COLUMNS
        )
    ).first()
    z_scores = [
        (col(name) - mean) / stddev if has_variance else lit(0.0)
        for name, (mean, stddev, has_variance) in zip(FEATURE_COLUMNS, feature_stats)
    ]
    return profiles.withColumn("point", array(*z_scores))


def _split_into_quantiles(points: DataFrame, num_buckets: int) -> DataFrame:
    """Split suppliers by mean delay into near-equal buckets, larger ones first, like `ntile`."""
    numbered = add_row_numbers(
        points, ["everyone"], ["mean_delay", "supplier_id"], "place"
    )
    bucket_size = f"(place_total DIV {num_buckets})"
    remainder = f"(place_total % {num_buckets})"
    boundary_flags = [
        f"int(place > {n} * {bucket_size} + least({n}, {remainder}))"
        for n in range(1, num_buckets + 1)
    ]
    return numbered.selectExpr(
        "point", f"{' + '.join(boundary_flags)} AS cluster", "0D AS distance"
    )


def _assign_clusters(points: DataFrame, centroids: Centroids) -> DataFrame:
    """Add the nearest centroid's index as `cluster`, and the squared `distance` to it."""
    distances_sql = ", ".join(
        " + ".join(
            f"pow(point[{axis}] - ({value!r}D), 2)"
            for axis, value in enumerate(centroid)
        )
        for centroid in centroids
    )
    return points.withColumn("distances", expr(f"array({distances_sql})")).selectExpr(
        "*",
        "array_position(distances, array_min(distances)) AS cluster",
        "array_min(distances) AS distance",
    )


def _summarize_clusters(assignments: DataFrame) -> list[Row]:
    """Collect the centroid, cost, and minimum and maximum point of each non-empty cluster."""
    centroid_sql = ", ".join(
        f"round(avg(point[{axis}]), {CENTROID_DECIMALS})"
        for axis in range(len(FEATURE_COLUMNS))
    )
    summaries = assignments.groupBy("cluster").agg(
        expr(f"array({centroid_sql}) AS centre"),
        expr(f"round(sum(distance), {CENTROID_DECIMALS}) AS cost"),
        expr("min(point) AS least_point"),
        expr("max(point) AS greatest_point"),
    )
    return sorted(summaries.collect())
