"""Entry points that train and apply the models on a directory of extracts."""

from datetime import date, datetime, timedelta

from pyspark.sql import DataFrame, SparkSession

from packyard.functions.dates import get_week_start
from packyard.operators.shaping import cast_report_types
from packyard.plans.mart.packs import get_purchased_packs
from packyard.plans.models import consumption, deliveries, segments
from packyard.settings import REPORT_TIME
from packyard.sources.extracts import ParquetExtracts

# By default the latest months are held out, so that predictions can be compared with actuals.
TRAIN_BEFORE = datetime(2024, 10, 1)
FORECAST_FROM = REPORT_TIME.date() - timedelta(weeks=consumption.HORIZON_WEEKS)


def late_delivery_risk(
    spark: SparkSession, source_dir: str, train_before: datetime = TRAIN_BEFORE
) -> DataFrame:
    """Predict the probability of a late first arrival for lines due on or after `train_before`."""
    features = deliveries.build_order_features(
        ParquetExtracts(spark, source_dir), train_before
    )
    return deliveries.predict_late_risk(features)


def arrival_delay_estimate(
    spark: SparkSession,
    source_dir: str,
    train_before: datetime = TRAIN_BEFORE,
    credible_deviations: float = deliveries.CLIP_DEVIATIONS,
) -> DataFrame:
    """Predict the days from due date to first arrival for lines due on or after `train_before`."""
    features = deliveries.build_order_features(
        ParquetExtracts(spark, source_dir), train_before
    )
    return deliveries.predict_delay(features, credible_deviations)


def supplier_segments(spark: SparkSession, source_dir: str) -> DataFrame:
    """Cluster suppliers into three reliability segments by delivery lateness and variability."""
    delays = deliveries.compute_line_delays(ParquetExtracts(spark, source_dir))
    return cast_report_types(
        segments.segment_suppliers(segments.build_supplier_profiles(delays))
    )


def consumption_forecast(
    spark: SparkSession, source_dir: str, forecast_from: date = FORECAST_FROM
) -> DataFrame:
    """Return twelve weeks of forecast and actual consumption per species."""
    weekly_consumption = consumption.aggregate_weekly_consumption(
        get_purchased_packs(ParquetExtracts(spark, source_dir))
    )
    return cast_report_types(
        consumption.forecast_consumption(
            weekly_consumption, get_week_start(forecast_from)
        )
    )
