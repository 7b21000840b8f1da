"""Overdue order backlog: current ageing, contract progress and weekly history."""

from datetime import date

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, date_add, expr, floor, greatest, lit

from packyard.functions.aggregates import sum_or_zero
from packyard.functions.dates import date_literal, days_between
from packyard.operators.filters import filter_overdue
from packyard.operators.shaping import create_literal_df

# Inclusive upper bound of each age band, in days. Anything older falls into an open-ended band.
AGE_BAND_LIMITS = (7, 30, 90)


def get_age_band(
    days_col: str, upper_bounds: tuple[int, ...] = AGE_BAND_LIMITS
) -> Column:
    """Bucket a non-negative number of days into a label such as "8-30" or "91+"."""
    lower_bounds = [0, *(bound + 1 for bound in upper_bounds)]
    when_clauses = " ".join(
        f"WHEN {days_col} <= {end} THEN '{start}-{end}'"
        for start, end in zip(lower_bounds, upper_bounds)
    )
    return expr(f"CASE {when_clauses} ELSE '{lower_bounds[-1]}+' END")


def overdue_ageing(lines: DataFrame) -> DataFrame:
    """Aggregate overdue lines, metres and value by supplier and age band, with subtotals for both.

    Totals across bands have the band "all", and totals across suppliers have a null supplier. The
    cube runs on pre-aggregated rows to avoid expanding every line for each grouping set.
    """
    measures = {
        "overdue_lines": count("*"),
        "pending_meters": F.sum("pending_meters"),
        "pending_value": sum_or_zero(expr("pending_meters * meter_price")),
        "unpriced_lines": expr("count_if(meter_price IS NULL)"),
    }
    return (
        filter_overdue(lines)
        .groupBy("supplier_id", get_age_band("days_since_due").alias("age_band"))
        .agg(*(measure.alias(name) for name, measure in measures.items()))
        .cube("supplier_id", "age_band")
        .agg(*(F.sum(name).alias(name) for name in measures))
        .fillna({"age_band": "all"})
    )


def compute_contract_progress(lines: DataFrame) -> DataFrame:
    """Summarise fulfilment per purchase contract and flag archive mismatches in `attention`.

    A contract is "archived_but_overdue" if its lines are still overdue but no longer listed as
    incoming, and "ready_to_archive" if it is not archived and has no pending or overdue lines.
    """
    is_pending = "is_active = 1 AND pending_meters > 0"
    attention_expr = """
        CASE WHEN purchase_contract_archived AND overdue_lines > 0 THEN 'archived_but_overdue'
             WHEN purchase_contract_archived THEN NULL
             WHEN awaited_lines + overdue_lines = 0 THEN 'ready_to_archive' END
    """
    return (
        lines.groupBy(
            *(
                "purchase_contract_id",
                "purchase_contract_number",
                "purchase_contract_archived",
            ),
            *("supplier_id", "supplier_name"),
        )
        .agg(
            count("*").alias("order_lines"),
            expr(f"count_if({is_pending}) AS awaited_lines"),
            expr("count_if(is_overdue = 1) AS overdue_lines"),
            sum_or_zero("ordered_volume").alias("ordered_m3"),
            sum_or_zero("received_volume").alias("received_m3"),
            expr(f"min(IF({is_pending}, order_due_date, NULL)) AS next_due_date"),
        )
        .withColumn("attention", expr(attention_expr))
    )


def build_backlog_history(
    lines: DataFrame, arrivals: DataFrame, start_date: date, end_date: date
) -> DataFrame:
    """Build backlog snapshots at 00:00 on `start_date` and every seventh day up to `end_date`.

    A line is in the backlog from when its due time passes until all ordered packs have arrived.
    Manual closures are ignored because the source has no timestamp for them.

    To avoid a cross join of lines and weeks, deltas are computed only for the weeks in which a
    line's shortfall changes, then summed per supplier and accumulated over time. Each window
    partition holds at most one row per week.
    """
    last_week = (end_date - start_date).days // 7

    def get_next_week_index(timestamp_col: str) -> Column:
        days = days_between(date_literal(start_date), timestamp_col)
        return greatest(floor(days / 7) + 1, lit(0)).alias("week")

    due_events = lines.filter(
        "ordered_packs > 0 AND order_due_date IS NOT NULL"
    ).select(
        "order_line_id",
        get_next_week_index("order_due_date"),
        "supplier_id",
        "ordered_packs",
    )
    arrival_events = arrivals.select(
        "order_line_id",
        get_next_week_index("effective_arrival_date"),
        lit(None),
        -col("packs"),
    )
    events = due_events.union(arrival_events).withColumnRenamed(
        "ordered_packs", "change"
    )
    weekly_deltas = _aggregate_weekly_changes(
        _compute_shortfall_changes(events.filter(f"week <= {last_week}"))
    )

    zero_baseline = create_literal_df(
        lines.sparkSession, [(0, 0, 0, 0)], weekly_deltas.schema.simpleString()
    )
    return (
        weekly_deltas.union(zero_baseline)
        .withColumn("week", expr(f"explode(sequence(week, {last_week}, 1))"))
        .groupBy(
            date_add(date_literal(start_date), expr("int(7 * week)")).alias(
                "week_start"
            )
        )
        .agg(*(F.sum(name).alias(name) for name in weekly_deltas.columns[1:]))
    )


def _compute_shortfall_changes(events: DataFrame) -> DataFrame:
    """Return one row per line and week in which its pack shortfall changes from `was` to `now`."""
    cumulative_window = Window.partitionBy("order_line_id").orderBy("week")
    return (
        events.groupBy("order_line_id", "week")
        .agg(F.sum("change").alias("change"), F.max("supplier_id").alias("supplier_id"))
        .withColumn("supplier_id", F.max("supplier_id").over(cumulative_window))
        .withColumn("shortfall", F.sum("change").over(cumulative_window))
        .selectExpr(
            "*",
            "greatest(shortfall, 0) AS now",
            "greatest(shortfall - change, 0) AS was",
        )
        .filter("now <> was")
    )


def _aggregate_weekly_changes(shortfall_changes: DataFrame) -> DataFrame:
    """Compute the weekly net change in the number of lines, packs and suppliers in the backlog."""
    cumulative_window = Window.partitionBy("supplier_id").orderBy("week")
    return (
        shortfall_changes.groupBy("supplier_id", "week")
        .agg(
            expr("sum(int(now > 0) - int(was > 0)) AS lines"),
            expr("sum(now - was) AS packs"),
        )
        .withColumn("behind", F.sum("lines").over(cumulative_window))
        .groupBy("week")
        .agg(
            F.sum("lines").alias("lines_behind"),
            F.sum("packs").alias("missing_packs"),
            expr("sum(int(behind > 0) - int(behind - lines > 0)) AS suppliers_behind"),
        )
    )
