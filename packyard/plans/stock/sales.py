"""Reports on material already assigned to sales orders."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, count_distinct, expr

from packyard.functions.aggregates import sum_or_zero
from packyard.operators.filters import filter_open_sales_lines
from packyard.operators.joins import join_aggregates, lookup
from packyard.plans.mart.waybills import get_waybills
from packyard.sources.extracts import Extracts
from packyard.sources.folders import materialize


def supplier_customer_flows(packs: DataFrame) -> DataFrame:
    """Aggregate packs, volume and purchase value by customer and supplier, across all statuses.

    `customer_share` is the supplier's fraction of the customer's volume. Packs that cannot be
    traced to a supplier are grouped under a null supplier, so each customer's shares sum to 1.
    """
    flows = materialize(
        packs.filter("customer_id IS NOT NULL")
        .groupBy("customer_id", "supplier_id", "customer_name", "supplier_name")
        .agg(
            count("*").alias("packs"),
            count("shipment_id").alias("shipped_packs"),
            count_distinct("sales_contract_id").alias("sales_contracts"),
            sum_or_zero("measured_m3").alias("volume_m3"),
            sum_or_zero(expr("measured_m3 * price_m3")).alias("purchase_value"),
        ),
        "flows",
    )
    customer_totals = flows.groupBy("customer_id").agg(
        F.sum("volume_m3").alias("customer_m3")
    )
    return lookup(flows, customer_totals, "customer_id", how="inner").selectExpr(
        *flows.columns,
        "try_divide(double(volume_m3), double(customer_m3)) AS customer_share"
    )


def compute_line_coverage(src: Extracts) -> DataFrame:
    """Compute usable packs, late packs and the shortfall for each open sales line.

    Written-off and consumed packs are excluded. Packs are pre-aggregated by line and waybill to
    avoid shuffling individual pack rows.
    """
    lines = filter_open_sales_lines(src["contract_delivery"]).selectExpr(
        "id AS sales_line_id", "due AS sales_due", "packs AS ordered_packs"
    )
    pack_counts = (
        src["product"]
        .filter("wrote_off IS NOT TRUE AND actual_used IS NULL")
        .groupBy(
            col("contract_delivery_id").alias("sales_line_id"), "purchase_waybill_id"
        )
        .agg(count("*").alias("packs"), count("shipment_id").alias("shipped"))
        .transform(lookup, lines, "sales_line_id", how="inner")
        .transform(lookup, get_waybills(src), "purchase_waybill_id", "sales_line_id")
    )
    coverage = pack_counts.groupBy("sales_line_id").agg(
        F.sum("packs").alias("usable_packs"),
        F.sum("shipped").alias("shipped_packs"),
        expr(
            "sum(IF(date(effective_arrival_date) > date(sales_due), packs, 0)) AS late_packs"
        ),
        F.max("effective_arrival_date").alias("last_arrival"),
    )
    return (
        join_aggregates(lines, coverage, "sales_line_id")
        .fillna(0, ["usable_packs", "shipped_packs", "late_packs"])
        .withColumn(
            "short_packs", expr("ordered_packs - least(usable_packs, ordered_packs)")
        )
    )
