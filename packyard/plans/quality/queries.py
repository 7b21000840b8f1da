"""Data quality reports, computed from a directory of extracts."""

from collections.abc import Mapping, Sequence

from pyspark.sql import DataFrame, SparkSession

from packyard.operators import profiling
from packyard.operators.shaping import cast_report_types, sort_ascending, union_segments
from packyard.plans.mart.packs import (
    join_measurements,
    join_pack_lineage,
    get_purchased_packs,
)
from packyard.plans.quality import integrity, receiving, reconciliation
from packyard.settings import OWN_WAREHOUSE
from packyard.sources.extracts import ParquetExtracts

# Audit log and production job columns that are candidates for the mart.
PROFILED_COLUMNS = {
    "product_log": ("id", "product_id", "description", "user_id", "wr_created"),
    "processing_work": (
        "id",
        "number",
        "description",
        "status",
        "finished",
        "wr_created",
    ),
}


def null_profile(
    spark: SparkSession,
    source_dir: str,
    columns: Mapping[str, Sequence[str]] = PROFILED_COLUMNS,
) -> DataFrame:
    """Return column null rates, lowest first per table, to show which are worth loading."""
    src = ParquetExtracts(spark, source_dir)
    profiles = {
        table: profiling.null_profile(src[table], table_columns)
        for table, table_columns in columns.items()
    }
    combined = union_segments(profiles, "table_name")
    return cast_report_types(
        sort_ascending(combined, ["table_name", "null_pct", "column_name"])
    )


def volume_fields(spark: SparkSession, source_dir: str) -> DataFrame:
    """Unpivot the non-null values of pack and piece columns with "vol" in their name.

    Includes columns that are not in the declared schema.
    """
    src = ParquetExtracts(spark, source_dir, as_found=["product", "product_piece"])
    keyed_tables = {
        "product": src["product"].selectExpr(
            "*", "id product_id", "double(NULL) piece_length"
        ),
        "product_piece": src["product_piece"].selectExpr(
            "*", "double(length) piece_length"
        ),
    }
    volumes = {
        table: profiling.unpivot_matching_measures(
            df, ["product_id", "piece_length"], "vol", "volume_m3"
        )
        for table, df in keyed_tables.items()
    }
    return union_segments(volumes, "table_name")


def key_violations(spark: SparkSession, source_dir: str) -> DataFrame:
    """Find null and duplicate source keys so they can be fixed before a load fails."""
    return integrity.find_source_key_violations(ParquetExtracts(spark, source_dir))


def broken_references(spark: SparkSession, source_dir: str) -> DataFrame:
    """Count null and orphaned references for each foreign key used by the mart."""
    return integrity.count_foreign_key_violations(ParquetExtracts(spark, source_dir))


def status_overrides(
    spark: SparkSession, source_dir: str, own_stock_id: int = OWN_WAREHOUSE
) -> DataFrame:
    """Count packs that match multiple statuses, by assigned and overridden status."""
    packs = ParquetExtracts(spark, source_dir)["product"]
    return cast_report_types(integrity.status_overrides(packs, own_stock_id))


def mart_exclusions(spark: SparkSession, source_dir: str) -> DataFrame:
    """Count the source lines and packs loaded into the mart, and those excluded by reason."""
    return cast_report_types(
        integrity.mart_exclusions(ParquetExtracts(spark, source_dir))
    )


def counter_reconciliation(spark: SparkSession, source_dir: str) -> DataFrame:
    """Find purchase lines whose fulfillment counters differ from the actual pack counts."""
    return cast_report_types(
        reconciliation.reconcile_counters(ParquetExtracts(spark, source_dir))
    )


def specification_deviations(spark: SparkSession, source_dir: str) -> DataFrame:
    """Count species, grade, certificate, size and length deviations in each supplier's packs."""
    src = ParquetExtracts(spark, source_dir)
    packs = join_measurements(get_purchased_packs(src), src, "left")
    return receiving.specification_deviations(join_pack_lineage(packs, src))


def orphan_packs(spark: SparkSession, source_dir: str) -> DataFrame:
    """Find packs that have a waybill but no order line, and suggest a line for each."""
    return receiving.find_orphan_packs(ParquetExtracts(spark, source_dir))


def duplicate_waybills(spark: SparkSession, source_dir: str) -> DataFrame:
    """Delivery notes that were entered more than once, each with the entry to keep."""
    return receiving.duplicate_waybills(ParquetExtracts(spark, source_dir))
