"""Forecast the weekly consumption of purchased material per species.

Weekly consumption is noisy around a slowly moving level, so the forecast is that level, estimated
as an exponentially weighted moving average. Each species uses the half-life with the lowest
backtest error on its own recent history.
"""

from datetime import date

from pyspark.sql import DataFrame
from pyspark.sql.functions import col, date_add, explode, expr, sequence

from packyard.functions.aggregates import sum_or_zero
from packyard.functions.dates import date_literal, days_between, week_start
from packyard.operators.joins import null_safe_join

HORIZON_WEEKS = 12
HALF_LIVES_IN_WEEKS = (4, 8, 16, 32)
NUM_BACKTESTS = 4

# Round the forecast so that reruns match regardless of floating-point summation order.
FORECAST_DECIMALS = 4


def aggregate_weekly_consumption(packs: DataFrame) -> DataFrame:
    """Sum consumed volume as `m3` per species and week. Weeks with no consumed packs are omitted."""
    return (
        packs.filter("actual_used IS NOT NULL")
        .groupBy("species_id", week_start("actual_used").alias("week_start"))
        .agg(sum_or_zero("volume").alias("m3"))
    )


def forecast_consumption(
    weekly_consumption: DataFrame,
    first_monday: date,
    horizon_weeks: int = HORIZON_WEEKS,
) -> DataFrame:
    """Return `forecast_m3` and `actual_m3` from `first_monday` on, fitted on earlier weeks only."""
    start_date = date_literal(first_monday)
    history = weekly_consumption.filter(col("week_start") < start_date).withColumn(
        "weeks_back", days_between("week_start", start_date) / 7
    )
    week_starts = sequence(
        start_date,
        date_add(start_date, 7 * (horizon_weeks - 1)),
        expr("INTERVAL 7 DAYS"),
    )
    forecast = _select_best_levels(history, horizon_weeks).withColumn(
        "week_start", explode(week_starts)
    )
    return null_safe_join(
        forecast, weekly_consumption, ["species_id", "week_start"], "left"
    ).selectExpr(
        "species_id",
        "week_start",
        "coalesce(m3, 0) AS actual_m3",
        f"round(greatest(level, 0), {FORECAST_DECIMALS}) AS forecast_m3",
    )


def _select_best_levels(history: DataFrame, horizon_weeks: int) -> DataFrame:
    """Return each species' current `level`, using the half-life with the lowest backtest error.

    Each backtest moves the forecast origin back by `shift` weeks; shift 0 is the actual forecast.
    Weeks without consumption have no rows, so the sum of weights is computed in closed form.
    """
    shifts_sql = ", ".join(str(horizon_weeks * i) for i in range(NUM_BACKTESTS + 1))
    decays_sql = ", ".join(
        f"{0.5 ** (1 / half_life)}D" for half_life in HALF_LIVES_IN_WEEKS
    )
    weighted_sum = "sum(IF(age > 0, m3 * pow(decay, age - 1), 0))"
    total_weight = "(1 - pow(decay, max(age))) / (1 - decay)"
    return (
        history.selectExpr("*", f"explode(array({decays_sql})) AS decay")
        .selectExpr("*", f"explode(array({shifts_sql})) AS shift")
        .withColumn("age", expr("weeks_back - shift"))
        .groupBy("species_id", "decay", "shift")
        .agg(
            expr(f"IF(max(age) > 0, {weighted_sum} / ({total_weight}), NULL) AS level"),
            expr(
                f"sum(IF(age BETWEEN {1 - horizon_weeks} AND 0, m3, 0)) / {horizon_weeks} AS outcome"
            ),
        )
        .groupBy("species_id", "decay")
        .agg(
            expr("max(IF(shift = 0, level, NULL)) AS level"),
            sum_or_zero(expr("IF(shift > 0, pow(level - outcome, 2), NULL)")).alias(
                "error"
            ),
        )
        .groupBy("species_id")
        .agg(
            expr(
                f"min_by(level, struct(round(error, {FORECAST_DECIMALS}), decay)) AS level"
            )
        )
    )
