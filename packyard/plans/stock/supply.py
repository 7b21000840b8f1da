"""Supply and demand matching: available-to-promise volumes and allocation of free packs."""

from datetime import date

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, expr, greatest

from packyard.functions.aggregates import sum_or_zero
from packyard.functions.dates import date_literal, get_week_start, week_start
from packyard.operators.filters import filter_open_sales_lines
from packyard.operators.joins import join_aggregates, lookup
from packyard.operators.ordered import running_max, running_totals
from packyard.plans.mart.views import IN_STOCK, INCOMING
from packyard.sources.extracts import Extracts
from packyard.sources.folders import materialize

# A pack matches a sales line if it was ordered with the same species and cross-section.
MATCH_KEYS = ("species_id", "height", "width")


def build_weekly_outlook(availability: DataFrame, today: date) -> DataFrame:
    """Compute free, incoming and cumulative available volume per species, size and week.

    Free stock and overdue or undated orders are assigned to the current week.
    """
    group_keys = ("species_name", "height", "width")
    due_date = expr(f"IF(segment = '{INCOMING}', order_due_date, NULL)")
    available_week = greatest(week_start(due_date), date_literal(get_week_start(today)))
    cumulative_window = Window.partitionBy(*group_keys).orderBy("week_start")
    return (
        availability.groupBy(*group_keys, available_week.alias("week_start"))
        .agg(
            sum_or_zero(expr(f"IF(segment = '{IN_STOCK}', m3, NULL)")).alias("free_m3"),
            sum_or_zero(expr(f"IF(segment = '{INCOMING}', m3, NULL)")).alias(
                "incoming_m3"
            ),
        )
        .withColumn(
            "available_m3", F.sum(expr("free_m3 + incoming_m3")).over(cumulative_window)
        )
    )


def get_allocatable_packs(free_packs: DataFrame, src: Extracts) -> DataFrame:
    """Join free packs to the species and cross-section of their purchase order line."""
    lines = src["contract_delivery"].selectExpr(
        "id purchase_contract_row_id", "contract_goods_id"
    )
    packs = free_packs.selectExpr(
        "product_id", "product_created_at", "purchase_contract_row_id"
    )
    return lookup(
        packs, _with_match_keys(lines, src), "purchase_contract_row_id", how="inner"
    )


def compute_unmet_demand(src: Extracts) -> DataFrame:
    """Return open sales lines with fewer packs reserved than ordered; `need` is the shortfall."""
    reserved_counts = (
        src["product"]
        .groupBy(col("contract_delivery_id").alias("sales_line_id"))
        .agg(count("*").alias("reserved"))
    )
    lines = filter_open_sales_lines(src["contract_delivery"]).selectExpr(
        "id AS sales_line_id", "due AS sales_due", "packs", "contract_goods_id"
    )
    unfilled_lines = (
        join_aggregates(lines, reserved_counts, "sales_line_id")
        .withColumn("need", expr("packs - coalesce(reserved, 0)"))
        .filter("need > 0")
    )
    return _with_match_keys(unfilled_lines, src)


def allocate_packs(packs: DataFrame, demand: DataFrame) -> DataFrame:
    """Allocate packs to sales lines in FIFO order: oldest pack first, earliest due line first.

    `packs` comes from `get_allocatable_packs` and `demand` from `compute_unmet_demand`. Within each
    species and size, running totals assign each pack one slot and each line a range of `need`
    slots. An as-of match then finds the last line starting at or before the pack's slot, and keeps
    it if its range includes that slot. This avoids a many-to-many join between packs and lines,
    and each line stays a single row regardless of quantity.
    """
    supply_rows = packs.selectExpr(
        *MATCH_KEYS, "true", "product_id", "product_created_at", "1"
    )
    demand_rows = demand.selectExpr(
        *MATCH_KEYS, "false", "sales_line_id", "sales_due", "need"
    )
    queue = materialize(
        supply_rows.union(demand_rows).toDF(
            *MATCH_KEYS, "is_pack", "id", "since", "slots"
        ),
        "allocation-queue",
    )
    fifo_order = [expr("since IS NULL"), "since", "id"]
    slot_ranges = materialize(
        running_totals(
            queue, [*MATCH_KEYS, "is_pack"], fifo_order, last_slot="slots"
        ).selectExpr(*queue.columns, "last_slot - slots + 1 AS slot"),
        "allocation-slots",
    )
    line_range = expr("IF(is_pack, NULL, struct(slot, slots, id, since))")
    return (
        running_max(slot_ranges, MATCH_KEYS, ["slot", "is_pack"], line=line_range)
        .filter("is_pack AND slot < line.slot + line.slots")
        .selectExpr(
            "id AS product_id",
            "line.id AS sales_line_id",
            "line.since AS sales_due",
            "slot - line.slot + 1 AS pack_position",
        )
    )


def _with_match_keys(lines: DataFrame, src: Extracts) -> DataFrame:
    goods_keys = (
        src["contract_goods"]
        .selectExpr("id AS contract_goods_id", *MATCH_KEYS)
        .dropna()
    )
    return lookup(lines, goods_keys, "contract_goods_id", how="inner")
