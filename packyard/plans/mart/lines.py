"""Build the order-line table from composable transformations.

Spark cannot know that a join key is unique, so it cannot eliminate a join whose columns are unused.
The transformations are therefore separate, and each report applies only those it needs.
"""

from datetime import datetime

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import count

from packyard.functions.dates import days_between
from packyard.functions.text import contract_number
from packyard.operators import line_rules
from packyard.operators.filters import filter_purchase_lines, filter_unarchived
from packyard.operators.joins import broadcast_if_small, join_aggregates, lookup
from packyard.operators.placement import TASK, Placement, distinct_links
from packyard.operators.shaping import spec_fallbacks
from packyard.plans.mart.codes import join_article, join_lookups
from packyard.plans.mart.schemas import ORDER_LINE_SCHEMA
from packyard.plans.mart.waybills import aggregate_line_arrivals
from packyard.sources.conform import select_schema_columns
from packyard.sources.extracts import Extracts

# The `build_mart_lines` filter, as a predicate on lines that were left-joined to their supplier.
IS_MART_LINE = "(purchase AND NOT archived AND supplier_id IS NOT NULL)"


def get_delivery_lines(src: Extracts) -> DataFrame:
    """Return all purchase and sales lines with the mart's column names."""
    return src["contract_delivery"].selectExpr(
        "id AS order_line_id",
        "contract_goods_id",
        "contract_id AS listed_contract_id",
        "purchase",
        "delivery_number AS order_line_number",
        "due AS order_due_date",
        "due_seller AS order_due_seller",
        "meters AS ordered_meters",
        "packs AS ordered_packs",
        "square_meters AS ordered_sqm",
        "pieces AS ordered_pieces",
        "volume AS ordered_volume",
        "volume_coef",
        "price_m3",
        "meter_price",
        "mark AS order_mark",
        "comment AS order_comment",
        "marking_comments",
        "finished AS is_finished",
        "archived",
        "production_date AS production_due_date",
        "notification_time AS notification_due",
    )


def get_purchase_lines(src: Extracts) -> DataFrame:
    """Return all purchase lines, including archived ones."""
    return filter_purchase_lines(get_delivery_lines(src))


def get_goods_rows(src: Extracts) -> DataFrame:
    """Return the specification of each goods row. `length_min` falls back to `length`."""
    goods = spec_fallbacks(src["contract_goods"], length_min=("length_min", "length"))
    return goods.selectExpr(
        "id AS contract_goods_id",
        "true AS has_goods",
        "contract_id AS goods_contract_id",
        "row_number AS goods_row_number",
        *("height", "width", "length_min", "length"),
        *("species_id", "grade_id", "treatment_id", "cert_id", "article_id"),
        *("quality", "material_spec"),
    )


def summarize_invoices(invoices: DataFrame) -> DataFrame:
    """Return the invoice row count and the first and last invoice date per goods row."""
    return invoices.groupBy("contract_goods_id").agg(
        count("*").alias("invoice_count"),
        F.min("invoice_date").alias("first_invoice_date"),
        F.max("invoice_date").alias("last_invoice_date"),
    )


def build_enriched_goods(src: Extracts) -> DataFrame:
    """Enrich goods rows with article, code names and invoices (null count if there are none)."""
    return _with_code_names(_build_goods_with_invoices(src), src)


def _build_goods_with_invoices(src: Extracts) -> DataFrame:
    invoice_summary = summarize_invoices(src["goods_invoice"])
    return join_aggregates(get_goods_rows(src), invoice_summary, "contract_goods_id")


def _with_code_names(goods: DataFrame, src: Extracts) -> DataFrame:
    return join_lookups(join_article(goods, src), src)


def join_contract_chain(
    lines: DataFrame, goods: DataFrame, src: Extracts, how: str = "inner"
) -> DataFrame:
    """Join each line to its goods row, that row's contract and the contract's supplier.

    An unmatched foreign key drops the line, or with `how="left"` leaves nulls from that join
    onward. The smallest tables are joined first, so that the lines are shuffled only once.
    """
    suppliers = src["trade_account"].selectExpr(
        "id AS account_id_supplier", "id AS supplier_id", "name AS supplier_name"
    )
    contracts = (
        src["trade_contract"]
        .withColumn(
            "purchase_contract_number", contract_number("number_prefix", "number")
        )
        .selectExpr(
            "id AS goods_contract_id",
            "id AS purchase_contract_id",
            "purchase_contract_number",
            "order_number AS purchase_order_number",
            "sentdate AS contract_sent_date",
            "archived AS purchase_contract_archived",
            "account_id_supplier",
        )
    )
    contracts = lookup(
        contracts, suppliers, "account_id_supplier", "purchase_contract_id", how
    )
    contracts = broadcast_if_small(contracts)
    goods = lookup(goods, contracts, "goods_contract_id", "contract_goods_id", how)
    return lookup(
        lines, broadcast_if_small(goods), "contract_goods_id", "order_line_id", how
    )


def build_mart_lines(src: Extracts, goods: DataFrame | None = None) -> DataFrame:
    """Return the mart's lines: unarchived purchase lines that resolve to a supplier.

    `goods` may be an enriched version of `get_goods_rows`. Lines of archived contracts are kept.
    """
    lines = filter_unarchived(get_purchase_lines(src))
    return join_contract_chain(
        lines, get_goods_rows(src) if goods is None else goods, src
    )


def join_fulfillment(
    lines: DataFrame, counters: DataFrame, key: str = "order_line_id"
) -> DataFrame:
    """Join the order system's fulfillment counters. Lines with nothing received often have none."""
    return join_aggregates(
        lines, counters.withColumnRenamed("contract_delivery_id", key), key
    )


def with_progress(lines: DataFrame, src: Extracts) -> DataFrame:
    """Add received, stock, shipped and pending quantities, `fulfillment_pct` and `is_active`."""
    return _with_progress_metrics(join_fulfillment(lines, src["delivery_filled"]))


def _with_progress_metrics(counted: DataFrame) -> DataFrame:
    active = line_rules.active_flag(
        "is_finished", "ordered_packs", "shipped_packs", "stock_packs"
    )
    return (
        counted.transform(line_rules.order_progress)
        .transform(line_rules.order_volumes)
        .transform(line_rules.fulfillment_pct)
        .withColumn("is_active", active.cast("int"))
    )


def with_progress_and_timing(
    lines: DataFrame, src: Extracts, as_of: datetime
) -> DataFrame:
    """Add progress metrics, plus due-date ageing and the overdue flag evaluated at `as_of`."""
    return _with_timing_metrics(with_progress(lines, src), as_of)


def _with_timing_metrics(progress: DataFrame, as_of: datetime) -> DataFrame:
    return line_rules.add_overdue_flag(
        line_rules.add_due_ageing(progress, as_of), as_of
    )


def compute_arrival_window(src: Extracts) -> DataFrame:
    """Return each line's first and last pack arrival date, including unmeasured packs."""
    return (
        aggregate_line_arrivals(src)
        .groupBy("order_line_id")
        .agg(
            F.min("effective_arrival_date").alias("first_arrival_date"),
            F.max("effective_arrival_date").alias("last_arrival_date"),
        )
    )


def with_arrivals(lines: DataFrame, src: Extracts) -> DataFrame:
    """Add the first and last arrival dates and the days from the due date to the first arrival."""
    return _with_first_arrival_delay(
        join_aggregates(lines, compute_arrival_window(src), "order_line_id")
    )


def _with_first_arrival_delay(lines: DataFrame) -> DataFrame:
    return lines.withColumn(
        "days_first_arrival_vs_due",
        days_between("order_due_date", "first_arrival_date"),
    )


def build_purchase_order_lines(src: Extracts, as_of: datetime) -> DataFrame:
    """Build the order-line table: one row per mart line, delivered or not.

    Invoice metrics are at goods-row grain and repeat on each of that row's lines; do not sum them.
    The line columns are shuffled once, partitioned by due month. Goods, counters and arrivals are
    co-partitioned with them, and code names and metrics are derived afterwards, so the output is
    already partitioned for writing.
    """
    lines = filter_unarchived(get_purchase_lines(src))
    placement = Placement(lines, ["trunc(order_due_date, 'month')"])
    assigned_lines = placement.assign(lines, "order_line_id")

    goods_keys = distinct_links(assigned_lines, ["contract_goods_id"], "order_line_id")
    goods = join_contract_chain(goods_keys, _build_goods_with_invoices(src), src).drop(
        "order_line_id"
    )
    line_keys = assigned_lines.select(TASK, "order_line_id").distinct()
    line_counters = join_fulfillment(line_keys, src["delivery_filled"])
    line_aggregates = join_aggregates(
        line_counters, compute_arrival_window(src), "order_line_id"
    )
    enriched = (
        placement.send(assigned_lines)
        .transform(placement.join, line_aggregates, ["order_line_id"])
        .transform(placement.join, goods, ["contract_goods_id"])
        .transform(_with_code_names, src)
        .transform(_with_progress_metrics)
        .transform(_with_timing_metrics, as_of)
        .transform(_with_first_arrival_delay)
    )
    return select_schema_columns(enriched, ORDER_LINE_SCHEMA)
