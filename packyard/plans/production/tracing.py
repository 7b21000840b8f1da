"""Trace material upstream and downstream through a job graph of any depth, including cycles.

Distance is the number of jobs on the shortest path from one pack to another.
"""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, count, expr

from packyard.operators.graph import connected_components
from packyard.operators.joins import lookup
from packyard.operators.reach import Reachability
from packyard.plans.production.jobs import build_job_edges
from packyard.sources.folders import materialize


def trace_pack_origins(packs: DataFrame) -> DataFrame:
    """Count the purchased packs and purchase lines upstream of each pack produced in-house.

    All outputs of a job share the same origins, so these are computed once per job. A purchased
    pack enters exactly one job, so pack counts are additive across jobs; a line can feed many jobs
    and is traced individually to avoid double counting.
    """
    flows = _count_pack_flows(packs, "is_purchased", "purchase_contract_row_id")
    purchased_inputs = flows.filter("is_purchased AND used_by IS NOT NULL")
    input_counts = purchased_inputs.groupBy("used_by").agg(
        F.sum("packs").alias("packs")
    )
    origin_labels = input_counts.selectExpr(
        "used_by AS node", "used_by AS origin", "packs", "0 AS lines"
    ).union(
        purchased_inputs.selectExpr(
            "used_by", "purchase_contract_row_id", "0", "1"
        ).dropna()
    )
    job_origins = (
        Reachability(build_job_edges(flows), origin_labels)
        .per_node("packs", "lines")
        .groupBy(col("node").alias("made_by"))
        .agg(
            F.sum("packs").alias("origin_packs"),
            F.sum("lines").alias("origin_lines"),
            expr("min(IF(packs > 0, distance + 1, NULL)) AS nearest_origin"),
            expr("max(IF(packs > 0, distance + 1, NULL)) AS farthest_origin"),
        )
    )
    produced_packs = packs.filter("made_by IS NOT NULL").select("product_id", "made_by")
    pack_origins = lookup(produced_packs, job_origins, "made_by").drop("made_by")
    return pack_origins.fillna(0, ["origin_packs", "origin_lines"])


def compute_recall_reach(packs: DataFrame) -> DataFrame:
    """Count, per supplier and customer, the packs that may contain the supplier's material.

    `packs` must include `supplier_id` and `customer_id`. A pack may count towards several
    suppliers, but only once for each, and has distance 0 to the supplier it was purchased from.
    """
    key_cols = ["supplier_id", "customer_id"]
    count_cols = ["packs", "shipped_packs"]
    flows = _count_pack_flows(packs, *key_cols)
    reachability = Reachability(
        build_job_edges(flows),
        flows.selectExpr("used_by AS node", "supplier_id").dropna(),
    )
    sold_flows = flows.filter("customer_id IS NOT NULL").withColumnRenamed(
        "made_by", "node"
    )
    resold_flows = sold_flows.filter("supplier_id IS NOT NULL")

    direct_counts = resold_flows.selectExpr(*key_cols, "0L AS distance", *count_cols)
    indirect_counts = reachability.per_mark(sold_flows, ["customer_id"], count_cols)
    double_counted = reachability.per_mark(resold_flows, key_cols, count_cols)
    return (
        direct_counts.union(
            indirect_counts.selectExpr(*key_cols, "distance + 1", *count_cols)
        )
        .union(
            double_counted.selectExpr(
                *key_cols, "distance + 1", *(f"-{name}" for name in count_cols)
            )
        )
        .groupBy(*key_cols, "distance")
        .agg(*(F.sum(name).alias(name) for name in count_cols))
        .filter("packs > 0")
        .groupBy(*key_cols)
        .agg(
            F.sum("packs").alias("packs"),
            expr("sum(IF(distance = 0, packs, 0)) AS direct_packs"),
            F.sum("shipped_packs").alias("shipped_packs"),
            F.max("distance").alias("max_distance"),
        )
    )


def production_lots(packs: DataFrame) -> DataFrame:
    """Group packs connected through shared jobs into lots, identified by their lowest product id.

    A pack links its producing and consuming jobs, so both are in the same connected component and
    either can be used to look up its lot.
    """
    components = connected_components(build_job_edges(packs)).toDF("job", "component")
    pack_job_pairs = packs.selectExpr(
        "product_id",
        "is_purchased",
        "stack(2, coalesce(used_by, made_by), true, made_by, false) AS (job, counts_here)",
    ).filter("job IS NOT NULL")
    job_stats = materialize(
        pack_job_pairs.groupBy("job")
        .agg(
            F.min("product_id").alias("first_pack"),
            expr("count_if(counts_here) AS packs"),
            expr("count_if(counts_here AND is_purchased) AS purchased"),
        )
        .join(components, "job", "left")
        .withColumn("component", coalesce("component", "job")),
        "job-lots",
    )
    lots = job_stats.groupBy("component").agg(
        F.min("first_pack").alias("lot_id"),
        F.sum("packs").alias("lot_packs"),
        F.sum("purchased").alias("lot_purchased_packs"),
        count("*").alias("lot_jobs"),
    )
    job_lots = lookup(
        job_stats.select("job", "component"), lots, "component", how="inner"
    )
    keyed_packs = packs.selectExpr("product_id", "coalesce(used_by, made_by) AS job")
    return lookup(keyed_packs, job_lots, "job", how="inner").drop("job", "component")


def _count_pack_flows(packs: DataFrame, *group_cols: str) -> DataFrame:
    """Count total and shipped packs by producing job, consuming job and `group_cols`."""
    flow_counts = packs.groupBy("made_by", "used_by", *group_cols).agg(
        count("*").alias("packs"), count("shipment_id").alias("shipped_packs")
    )
    return materialize(flow_counts, "flows")
