"""Goods receipt checks: specification deviations, orphan packs and duplicate waybills."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, expr, trim

from packyard.functions.text import ascii_upper
from packyard.operators.joins import join_aggregates, null_safe_join, lookup
from packyard.operators.shaping import top_row_per_key
from packyard.sources.extracts import Extracts


def specification_deviations(packs: DataFrame) -> DataFrame:
    """Count packs that deviate from their goods row specification, by supplier and deviation type.

    A code that is specified on the order but null on the pack is a deviation. A null size is not.
    """
    deviations = {
        **{
            f"wrong_{code}": f"spec_{code}_id IS NOT NULL AND NOT ({code}_id <=> spec_{code}_id)"
            for code in ("species", "grade", "cert")
        },
        "undersized": "actual_height < spec_height OR actual_width < spec_width",
        "wrong_length": "shortest_mm < spec_length_min OR longest_mm > spec_length",
    }
    return (
        packs.filter("supplier_id IS NOT NULL")
        .groupBy("supplier_id")
        .agg(
            count("*").alias("packs"),
            *(
                expr(f"count_if({condition}) AS {name}")
                for name, condition in deviations.items()
            ),
        )
    )


def find_orphan_packs(src: Extracts) -> DataFrame:
    """Find packs with a waybill but no order line, and suggest the waybill's most frequent line.

    Only existing lines are suggested, and ties are broken by the smallest id.
    """
    waybill_packs = (
        src["product"]
        .selectExpr(
            "id AS product_id",
            "purchase_waybill_id AS waybill_id",
            "purchase_contract_row_id line",
        )
        .filter("waybill_id IS NOT NULL")
    )
    line_counts = (
        waybill_packs.groupBy("waybill_id", "line")
        .agg(count("*").alias("packs"))
        .transform(
            lookup,
            src["contract_delivery"].selectExpr("id AS line"),
            "line",
            how="inner",
        )
        .withColumn("seniority", expr("~line"))
    )
    suggested_lines = top_row_per_key(
        line_counts, ["waybill_id"], ["packs", "seniority", "line"], "candidates"
    )
    return lookup(
        waybill_packs.filter("line IS NULL").drop("line"), suggested_lines, "waybill_id"
    ).selectExpr(
        "product_id",
        "waybill_id",
        "coalesce(candidates, 0) AS candidate_lines",
        "line AS suggested_line_id",
        "coalesce(packs, 0) AS supporting_packs",
    )


def duplicate_waybills(src: Extracts) -> DataFrame:
    """Return duplicate waybills with the canonical id and the number of packs to reassign to it.

    Waybills are duplicates if they share an issue date and the supplier's waybill number, ignoring
    case and surrounding spaces. The smallest id is canonical. Rows are joined to their group's
    aggregate instead of self-joined, so the cost stays linear even for large duplicate groups.
    """
    dedup_keys = ("seller_number", "sent_day")
    waybills = (
        src["purchase_waybill"]
        .withColumn("seller_number", ascii_upper(trim("number_seller")))
        .selectExpr("id AS waybill_id", "seller_number", "date(sentdate) AS sent_day")
        .filter("seller_number <> '' AND sent_day IS NOT NULL")
    )
    duplicate_groups = (
        waybills.groupBy(*dedup_keys)
        .agg(F.min("waybill_id").alias("kept_waybill_id"), count("*").alias("entries"))
        .filter("entries > 1")
    )
    duplicates = null_safe_join(waybills, duplicate_groups, dedup_keys).filter(
        "waybill_id <> kept_waybill_id"
    )
    pack_counts = (
        src["product"].groupBy(col("purchase_waybill_id").alias("waybill_id")).count()
    )
    return join_aggregates(duplicates, pack_counts, "waybill_id").selectExpr(
        "waybill_id",
        "kept_waybill_id",
        *dedup_keys,
        "entries",
        "coalesce(count, 0) AS packs_to_move",
    )
