"""Inventory valuation, ageing, balance history and stock count sampling."""

from datetime import date

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    count,
    count_if,
    date_add,
    date_sub,
    explode,
    expr,
    greatest,
    lag,
    lead,
    least,
    product,
    row_number,
    sequence,
    when,
)

from packyard.functions.aggregates import volume_value_stats, sum_or_zero
from packyard.functions.dates import date_literal, days_between
from packyard.operators.joins import null_safe_join
from packyard.operators.ordered import take_top_fraction
from packyard.operators.pack_rules import IS_ON_HAND

# Fall back to the record's creation time when a pack has no dated waybill.
IN_STOCK_SINCE = "coalesce(effective_arrival_date, product_created_at)"

OLDEST_PER_SIZE = 5
SAMPLE_ONE_IN = 50


def compute_valuation(packs: DataFrame) -> DataFrame:
    """Roll up pack count, volume and purchase value by status, warehouse and species.

    `depth` is the number of dimensions a row is grouped by. It distinguishes subtotals from rows
    with a null warehouse or species. Subtotals are computed from the pre-aggregated detail rows.
    """
    dimensions = ("material_status", "stock_account_id", "species_name")
    details = packs.groupBy(*dimensions).agg(
        count("*").alias("packs"),
        *volume_value_stats("measured_m3", "price_m3", "purchase_value"),
    )
    measures = details.columns[len(dimensions) :]
    depth = expr(f"{len(dimensions)} - bit_count(grouping_id()) AS depth")
    return (
        details.rollup(*dimensions)
        .agg(depth, *(F.sum(name).alias(name) for name in measures))
        .selectExpr("depth", *dimensions, *measures)
    )


def find_oldest_packs(
    packs: DataFrame, today: date, top_n: int = OLDEST_PER_SIZE
) -> DataFrame:
    """Return the `top_n` oldest packs in stock for each species, grade and measured size.

    Spark also applies the `row_number` limit before the shuffle, so each task emits at most
    `top_n` rows even for the largest group. Groups are counted separately to preserve this
    optimization.
    """
    group_keys = ("species_id", "grade_id", "height_purchase", "width_purchase")
    dated_packs = packs.selectExpr(
        "product_id", *group_keys, f"{IN_STOCK_SINCE} AS in_stock_since"
    ).filter("in_stock_since IS NOT NULL")
    age_window = Window.partitionBy(*group_keys).orderBy("in_stock_since", "product_id")
    oldest_packs = (
        dated_packs.withColumn(
            "days_in_stock", days_between("in_stock_since", date_literal(today))
        )
        .withColumn("age_rank", row_number().over(age_window))
        .filter(f"age_rank <= {top_n}")
    )
    return null_safe_join(
        oldest_packs,
        dated_packs.groupBy(*group_keys).agg(count("*").alias("group_packs")),
        group_keys,
    )


def build_stock_intervals(packs: DataFrame) -> DataFrame:
    """Return the dates each pack `entered` and `left` stock; `left` is null while it is on hand.

    The exit date is the consumption date. Shipments and write-offs have no date, so the pack's
    last modified date is used instead. The exit date is clamped to be on or after the entry date.
    """
    entry_date = f"date({IN_STOCK_SINCE})"
    exit_date = "date(coalesce(actual_used, product_modified_at))"
    return packs.selectExpr(
        "species_id",
        "volume",
        f"{entry_date} AS entered",
        f"IF({IS_ON_HAND}, NULL, greatest({exit_date}, {entry_date})) AS left",
    ).filter("entered IS NOT NULL")


def build_stock_movements(packs: DataFrame) -> DataFrame:
    """Unpivot stock intervals into one row per entry (`sign` 1) or exit (-1), dated by `day`."""
    unpivot_expr = "stack(2, entered, 1, left, -1) AS (day, sign)"
    return (
        build_stock_intervals(packs)
        .selectExpr("species_id", "volume", unpivot_expr)
        .filter("day IS NOT NULL")
    )


def estimate_dwell_curve(intervals: DataFrame, today: date) -> DataFrame:
    """Estimate the Kaplan-Meier survival curve of time in stock for each species.

    Packs still in stock are right-censored and count as at risk up to their current age; dropping
    them would underestimate dwell time. Each window partition has one row per age in days.
    """
    as_of_date = date_literal(today)
    has_left = (col("left") <= as_of_date).eqNullSafe(True)
    age_window = Window.partitionBy("species_id").orderBy("age_days")
    at_risk_window = age_window.rowsBetween(
        Window.currentRow, Window.unboundedFollowing
    )
    return (
        intervals.filter(col("entered") <= as_of_date)
        .groupBy(
            "species_id",
            days_between("entered", least("left", as_of_date)).alias("age_days"),
        )
        .agg(
            count_if(has_left).alias("packs_left"),
            count_if(~has_left).alias("packs_waiting"),
        )
        .withColumn(
            "packs_at_risk",
            F.sum(expr("packs_left + packs_waiting")).over(at_risk_window),
        )
        .select(
            *("species_id", "age_days", "packs_at_risk", "packs_left", "packs_waiting"),
            product(expr("1 - packs_left / packs_at_risk"))
            .over(age_window)
            .alias("share_remaining"),
        )
    )


def compute_daily_balance(
    movements: DataFrame, start_date: date, end_date: date
) -> DataFrame:
    """Compute daily inflow, outflow and balance per species from `start_date` through `end_date`.

    Movements outside the period are clamped to the day before or after it, so each window
    partition has at most one row per day of that range.
    """
    start = date_literal(start_date)
    end = date_literal(end_date)
    day_before = date_sub(start, 1)
    day_after = date_add(end, 1)
    daily_changes = movements.groupBy(
        "species_id", least(greatest("day", day_before), day_after).alias("day")
    ).agg(
        expr("count_if(sign > 0) AS packs_in"),
        expr("count_if(sign < 0) AS packs_out"),
        sum_or_zero(expr("IF(sign > 0, volume, -volume)")).alias("m3_change"),
    )

    # Fill date gaps: each row generates the missing days before it, and the last row those after.
    movement_window = Window.partitionBy("species_id").orderBy("day")
    date_range = sequence(
        coalesce(date_add(lag("day").over(movement_window), 1), day_before),
        when(lead("day").over(movement_window).isNull(), day_after).otherwise(
            col("day")
        ),
    )
    change_cols = ("packs_in", "packs_out", "m3_change")
    cumulative_window = Window.partitionBy("species_id").orderBy("stock_date")
    return (
        daily_changes.withColumn("covered", date_range)
        .withColumn("stock_date", explode("covered"))
        .withColumns(
            {name: expr(f"IF(stock_date = day, {name}, 0)") for name in change_cols}
        )
        .select(
            *("species_id", "stock_date", "packs_in", "packs_out"),
            F.sum(expr("packs_in - packs_out"))
            .over(cumulative_window)
            .alias("packs_on_hand"),
            F.sum("m3_change").over(cumulative_window).alias("m3_on_hand"),
        )
        .filter(col("stock_date").between(start, end))
    )


def sample_packs_for_count(
    packs: DataFrame, count_date: date, one_in: int = SAMPLE_ONE_IN
) -> DataFrame:
    """Sample one in `one_in` on-hand packs, stratified by warehouse, with at least one from each.

    Packs are selected in order of the SHA-256 hash of "<count_date>:<pack id>", so an auditor can
    reproduce the sample with any tool. For large warehouses, only the first buckets are shuffled.
    """
    on_hand = packs.filter(IS_ON_HAND).selectExpr(
        "product_id", "product_label", "stock_account_id"
    )
    sample_hash = expr(f"sha2(concat('{count_date.isoformat()}:', product_id), 256)")
    return take_top_fraction(
        on_hand, ["stock_account_id"], [sample_hash], "draw_number", one_in
    ).selectExpr(
        *on_hand.columns,
        "draw_number_total AS warehouse_packs",
        f"(draw_number_total + {one_in - 1}) DIV {one_in} AS sample_size",
        "draw_number",
    )
