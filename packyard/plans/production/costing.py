"""Raw material costing for packs produced in-house."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import count, expr, lit

from packyard.functions.aggregates import sum_or_zero
from packyard.operators.graph import accumulate_downstream
from packyard.operators.joins import join_aggregates, lookup
from packyard.sources.folders import materialize

# Allocate a job's cost by volume, or equally if none of its outputs has a volume.
_COST_SHARE_EXPR = (
    "IF(output_m3 > 0, double(m3) / double(output_m3), packs / output_packs)"
)


def roll_up_costs(packs: DataFrame) -> DataFrame:
    """Propagate purchase costs through jobs to get each produced pack's `stage` and `material_cost`.

    A job's cost is the sum of its input costs and is allocated to its outputs. A pack that
    re-enters the job that produced it, or an earlier one, is rework and propagates no cost, which
    keeps the graph acyclic. The stage is the number of jobs on the longest path to the pack.

    Packs with the same source and target job are aggregated into one edge first, so that costs
    propagate over the job graph rather than over individual packs.
    """
    pack_costs = packs.filter("made_by IS NOT NULL OR used_by IS NOT NULL").selectExpr(
        "product_id",
        "made_by",
        "IF(made_by >= used_by, NULL, used_by) AS used_by",
        "greatest(volume, 0) AS m3",
        "coalesce(volume * price_m3, 0) AS own_cost",
    )
    pack_costs = materialize(pack_costs, "pack-costs")
    produced_packs = pack_costs.filter("made_by IS NOT NULL")

    output_totals = produced_packs.groupBy("made_by").agg(
        count("*").alias("output_packs"), F.sum("m3").alias("output_m3")
    )
    edges = (
        produced_packs.filter("used_by IS NOT NULL")
        .groupBy("made_by", "used_by")
        .agg(count("*").alias("packs"), F.sum("m3").alias("m3"))
        .transform(lookup, output_totals, "made_by", how="inner")
        .selectExpr(
            "made_by AS source", "used_by AS target", f"{_COST_SHARE_EXPR} AS share"
        )
    )
    direct_costs = (
        pack_costs.selectExpr(
            "stack(2, used_by, own_cost, made_by, NULL) AS (node, amount)"
        )
        .filter("node IS NOT NULL")
        .groupBy("node")
        .agg(sum_or_zero("amount").alias("amount"))
    )
    job_costs = accumulate_downstream(direct_costs, edges).withColumnRenamed(
        "node", "made_by"
    )
    job_totals = join_aggregates(job_costs, output_totals, "made_by", "inner")
    return lookup(
        produced_packs.withColumn("packs", lit(1)), job_totals, "made_by", how="inner"
    ).selectExpr(
        "product_id",
        "depth + 1 AS stage",
        f"own_cost + amount * {_COST_SHARE_EXPR} AS material_cost",
    )


def compute_contract_profitability(
    packs: DataFrame, sales_prices: DataFrame, contracts: DataFrame
) -> DataFrame:
    """Compute the revenue and material cost of shipped packs per sales contract.

    `packs` must contain all packs with their purchase price, and `sales_prices` each line's
    `sales_price_m3`. The cost of packs with unknown revenue is reported separately, so that
    `cost_share` compares cost and revenue for the same packs.
    """
    customers = contracts.selectExpr("id AS contract_id", "account_id AS customer_id")
    sold_packs = (
        packs.filter("shipment_id IS NOT NULL AND contract_id IS NOT NULL")
        .transform(lookup, sales_prices, "contract_delivery_id", "product_id")
        .join(roll_up_costs(packs), "product_id", "left")
        .selectExpr(
            "contract_id",
            "made_by",
            "volume * sales_price_m3 AS revenue",
            "coalesce(material_cost, double(volume * price_m3)) AS cost",
        )
    )
    contract_totals = sold_packs.groupBy("contract_id").agg(
        count("*").alias("sold_packs"),
        count("made_by").alias("made_packs"),
        expr("count_if(revenue IS NULL) AS unpriced_packs"),
        sum_or_zero("revenue").alias("revenue"),
        sum_or_zero(expr("IF(revenue IS NULL, NULL, cost)")).alias("material_cost"),
        sum_or_zero(expr("IF(revenue IS NULL, cost, NULL)")).alias("unpriced_cost"),
    )
    return join_aggregates(
        customers, contract_totals, "contract_id", "inner"
    ).selectExpr(
        "contract_id AS sales_contract_id",
        "* EXCEPT (contract_id)",
        "IF(revenue > 0, material_cost / revenue, NULL) AS cost_share",
    )
