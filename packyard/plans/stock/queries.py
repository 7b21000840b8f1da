"""Stock and sales reports, computed from a directory of extracts."""

from datetime import date, datetime

from pyspark.sql import DataFrame, SparkSession

from packyard.operators.pack_rules import material_status
from packyard.operators.shaping import cast_report_types
from packyard.plans.mart import packs
from packyard.plans.mart.codes import join_lookups
from packyard.plans.mart.waybills import join_waybill
from packyard.plans.stock import inventory, sales, supply
from packyard.settings import HISTORY_START, OWN_WAREHOUSE, REPORT_TIME
from packyard.sources.extracts import ParquetExtracts


def stock_valuation(
    spark: SparkSession, source_dir: str, own_stock_id: int = OWN_WAREHOUSE
) -> DataFrame:
    """Value purchased material at cost by status, warehouse and species, with subtotals."""
    src = ParquetExtracts(spark, source_dir)
    priced_packs = (
        material_status(packs.get_purchased_packs(src), own_stock_id)
        .transform(packs.join_measurements, src)
        .transform(packs.join_line_terms, src)
        .transform(join_lookups, src, ["species"])
    )
    return cast_report_types(inventory.compute_valuation(priced_packs))


def oldest_free_packs(
    spark: SparkSession,
    source_dir: str,
    as_of: datetime = REPORT_TIME,
    own_stock_id: int = OWN_WAREHOUSE,
) -> DataFrame:
    """Return the five oldest free packs per species, grade and size, for FIFO picking."""
    src = ParquetExtracts(spark, source_dir)
    free_packs = join_waybill(packs.get_free_packs(src, own_stock_id), src)
    return cast_report_types(inventory.find_oldest_packs(free_packs, as_of.date()))


def daily_stock_balance(
    spark: SparkSession,
    source_dir: str,
    since: date = HISTORY_START,
    as_of: datetime = REPORT_TIME,
) -> DataFrame:
    """Return the daily inflow, outflow and balance of purchased packs per species."""
    src = ParquetExtracts(spark, source_dir)
    movements = inventory.build_stock_movements(
        join_waybill(packs.get_purchased_packs(src), src)
    )
    return cast_report_types(
        inventory.compute_daily_balance(movements, since, as_of.date())
    )


def stock_dwell_curve(
    spark: SparkSession, source_dir: str, as_of: datetime = REPORT_TIME
) -> DataFrame:
    """Estimate dwell time of purchased packs per species, treating on-hand packs as censored."""
    src = ParquetExtracts(spark, source_dir)
    intervals = inventory.build_stock_intervals(
        join_waybill(packs.get_purchased_packs(src), src)
    )
    return cast_report_types(inventory.estimate_dwell_curve(intervals, as_of.date()))


def stock_count_sample(
    spark: SparkSession, source_dir: str, as_of: datetime = REPORT_TIME
) -> DataFrame:
    """Return a deterministic 2% sample of on-hand packs per warehouse for a physical count."""
    src = ParquetExtracts(spark, source_dir)
    return cast_report_types(
        inventory.sample_packs_for_count(packs.get_all_packs(src), as_of.date())
    )


def free_stock_allocation(
    spark: SparkSession, source_dir: str, own_stock_id: int = OWN_WAREHOUSE
) -> DataFrame:
    """Propose a FIFO allocation of free purchased packs to open sales lines, earliest due first."""
    src = ParquetExtracts(spark, source_dir)
    allocatable_packs = supply.get_allocatable_packs(
        packs.get_free_packs(src, own_stock_id), src
    )
    return cast_report_types(
        supply.allocate_packs(allocatable_packs, supply.compute_unmet_demand(src))
    )


def supplier_customer_flows(spark: SparkSession, source_dir: str) -> DataFrame:
    """Return the amount of each supplier's material assigned to each customer's sales contracts."""
    src = ParquetExtracts(spark, source_dir)
    enriched_packs = (
        packs.join_measurements(packs.get_purchased_packs(src), src)
        .transform(packs.join_customer, src)
        .transform(packs.join_pack_lineage, src)
    )
    return cast_report_types(sales.supplier_customer_flows(enriched_packs))


def sales_line_coverage(spark: SparkSession, source_dir: str) -> DataFrame:
    """Report whether each open sales line has enough usable packs and if they arrived on time."""
    return cast_report_types(
        sales.compute_line_coverage(ParquetExtracts(spark, source_dir))
    )
