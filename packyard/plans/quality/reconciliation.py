"""Reconciliation of mart volumes and fulfillment counters against source records."""

from decimal import Decimal

from pyspark.sql import DataFrame
from pyspark.sql.functions import col, count, expr, when

from packyard.operators.joins import join_aggregates
from packyard.operators.pack_rules import IS_ON_HAND
from packyard.plans.mart.lines import join_fulfillment, get_purchase_lines
from packyard.plans.mart.packs import (
    join_pack_lengths,
    get_measured_lengths,
    get_purchased_packs,
)
from packyard.sources.extracts import Extracts


def reconcile_volumes(
    src: Extracts, stored_packs: DataFrame, tolerance: Decimal = Decimal(0)
) -> DataFrame:
    """Compare source volumes of purchased packs with a stored pack table, per pack and length.

    The `verdict` is "match", "mismatch", "missing_in_mart" or "missing_in_source". Volumes and
    lengths use null-safe equality. The two sides are unioned and aggregated, which takes one
    shuffle and sums duplicate rows instead of fanning them out as a join would.
    """
    keys = ("product_id", "actual_length_mm")
    pieces = join_pack_lengths(get_purchased_packs(src), get_measured_lengths(src))
    combined = pieces.selectExpr(
        *keys, "false AS stored", "actual_volume_m3 AS m3"
    ).union(stored_packs.selectExpr(*keys, "true", "actual_volume_m3"))
    volumes_match = expr("source_m3 <=> mart_m3") | (
        expr("abs(source_m3 - mart_m3)") <= tolerance
    )
    verdict = (
        when(expr("NOT in_mart"), "missing_in_mart")
        .when(expr("NOT in_source"), "missing_in_source")
        .when(volumes_match, "match")
        .otherwise("mismatch")
    )
    return (
        combined.groupBy(*keys)
        .agg(
            expr("sum(IF(stored, NULL, m3)) AS source_m3"),
            expr("sum(IF(stored, m3, NULL)) AS mart_m3"),
            expr("bool_or(NOT stored) AS in_source"),
            expr("bool_or(stored) AS in_mart"),
        )
        .select(*keys, "source_m3", "mart_m3", verdict.alias("verdict"))
    )


def reconcile_counters(src: Extracts) -> DataFrame:
    """Return purchase lines whose counters differ from the counts of packs referencing them."""
    actual_counts = (
        src["product"]
        .groupBy(col("purchase_contract_row_id").alias("order_line_id"))
        .agg(
            count("*").alias("actual_done"),
            expr(f"count_if({IS_ON_HAND}) AS actual_stock"),
            count("shipment_id").alias("actual_shipped"),
        )
    )
    counters = ("done", "stock", "shipped")
    select_exprs = []
    for name in counters:
        select_exprs.append(f"coalesce(packs_{name}, 0) AS counter_{name}")
        select_exprs.append(f"coalesce(actual_{name}, 0) AS actual_{name}")
    return (
        join_fulfillment(get_purchase_lines(src), src["delivery_filled"])
        .transform(join_aggregates, actual_counts, "order_line_id")
        .selectExpr("order_line_id", *select_exprs)
        .filter(" OR ".join(f"counter_{name} <> actual_{name}" for name in counters))
    )
