"""Purchasing reports, computed from a directory of extracts."""

from datetime import date, datetime, timedelta

from pyspark.sql import DataFrame, SparkSession

from packyard.functions.dates import get_week_start
from packyard.operators.joins import lookup
from packyard.operators.shaping import cast_report_types
from packyard.plans.mart.codes import join_article
from packyard.plans.mart.lines import (
    get_goods_rows,
    build_mart_lines,
    get_purchase_lines,
    with_progress_and_timing,
)
from packyard.plans.mart.packs import (
    join_delivery,
    join_measurements,
    get_purchased_packs,
)
from packyard.plans.mart.reports import build_delivery_fulfillment_report
from packyard.plans.mart.waybills import aggregate_line_arrivals
from packyard.plans.purchasing import backlog, prices, punctuality, spend
from packyard.settings import HISTORY_START, REPORT_TIME
from packyard.sources.extracts import ParquetExtracts


def supplier_monthly_scorecard(spark: SparkSession, source_dir: str) -> DataFrame:
    """Return each supplier's monthly on-time rate, rolling rate and rank for measured packs."""
    src = ParquetExtracts(spark, source_dir)
    deliveries = punctuality.get_rated_deliveries(
        join_measurements(get_purchased_packs(src), src), src
    )
    return cast_report_types(punctuality.build_monthly_scorecard(deliveries))


def lateness_percentiles(spark: SparkSession, source_dir: str) -> DataFrame:
    """Return each supplier's median and tail lateness, to complement the mean and maximum."""
    src = ParquetExtracts(spark, source_dir)
    deliveries = punctuality.get_rated_deliveries(get_purchased_packs(src), src)
    return cast_report_types(punctuality.lateness_percentiles(deliveries))


def overdue_ageing(
    spark: SparkSession, source_dir: str, as_of: datetime = REPORT_TIME
) -> DataFrame:
    """Return overdue quantities and value by supplier and ageing bucket, with totals for each."""
    src = ParquetExtracts(spark, source_dir)
    return cast_report_types(
        backlog.overdue_ageing(
            with_progress_and_timing(build_mart_lines(src), src, as_of)
        )
    )


def purchase_contract_progress(
    spark: SparkSession, source_dir: str, as_of: datetime = REPORT_TIME
) -> DataFrame:
    """Summarize pending and overdue lines per purchase contract and flag contracts to archive."""
    src = ParquetExtracts(spark, source_dir)
    return cast_report_types(
        backlog.compute_contract_progress(
            with_progress_and_timing(build_mart_lines(src), src, as_of)
        )
    )


def overdue_backlog_history(
    spark: SparkSession,
    source_dir: str,
    since: date = HISTORY_START,
    as_of: datetime = REPORT_TIME,
) -> DataFrame:
    """Rebuild the overdue purchase backlog as of each Monday, which mart snapshots don't retain."""
    src = ParquetExtracts(spark, source_dir)
    first_monday = get_week_start(since + timedelta(days=6))
    return cast_report_types(
        backlog.build_backlog_history(
            build_mart_lines(src),
            aggregate_line_arrivals(src),
            first_monday,
            as_of.date(),
        )
    )


def open_commitments(spark: SparkSession, source_dir: str) -> DataFrame:
    """Return undelivered value by trader, payment terms and due month, for cash flow planning."""
    fulfillment = build_delivery_fulfillment_report(ParquetExtracts(spark, source_dir))
    return cast_report_types(spend.open_commitments(fulfillment))


def uninvoiced_receipts(spark: SparkSession, source_dir: str) -> DataFrame:
    """Return the value of goods received but not invoiced, per supplier and month."""
    src = ParquetExtracts(spark, source_dir)
    packs = join_delivery(join_measurements(get_purchased_packs(src), src), src)
    return cast_report_types(spend.uninvoiced_receipts(packs))


def supplier_spend_ranking(spark: SparkSession, source_dir: str) -> DataFrame:
    """Rank suppliers by ordered value within each year to show spend concentration."""
    return cast_report_types(
        spend.rank_suppliers_by_spend(
            build_mart_lines(ParquetExtracts(spark, source_dir))
        )
    )


def purchase_price_trend(spark: SparkSession, source_dir: str) -> DataFrame:
    """Return the monthly volume-weighted purchase price for each article group."""
    src = ParquetExtracts(spark, source_dir)
    return cast_report_types(
        prices.compute_price_trend(join_article(build_mart_lines(src), src))
    )


def price_outliers(spark: SparkSession, source_dir: str) -> DataFrame:
    """Find purchase lines with outlier prices for their article group, likely data entry errors."""
    src = ParquetExtracts(spark, source_dir)
    goods = join_article(get_goods_rows(src), src)
    lines = lookup(get_purchase_lines(src), goods, "contract_goods_id", how="inner")
    return cast_report_types(prices.find_price_outliers(lines))
