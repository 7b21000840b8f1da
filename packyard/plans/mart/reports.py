"""Two contract reports built directly from the extracts, including archived lines."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from packyard.functions.aggregates import sum_or_zero
from packyard.operators.filters import filter_purchase_lines
from packyard.operators.joins import (
    broadcast_if_small,
    join_aggregates,
    join_on_fallback_key,
    lookup,
)
from packyard.operators.line_rules import active_flag
from packyard.operators.shaping import null_placeholders, quoted, spec_fallbacks
from packyard.plans.mart.codes import get_code_list, join_article, join_lookups
from packyard.plans.mart.lines import summarize_invoices, join_fulfillment
from packyard.sources.extracts import Extracts
from packyard.sources.schemas import QUANTITY

# The report's quantity columns, named `<unit>_<measure>`, in output order.
REPORTED_MEASURES = {
    "packs": "needed balance done stock shipped semi finished unpacked",
    "meters": "needed done stock shipped balance finished semi unpacked",
    "square_meters": "needed balance done stock shipped finished semi unpacked",
    "pieces": "needed done stock shipped balance finished semi unpacked",
    "volume": "needed done stock shipped balance finished semi unpacked",
    "bundles": "needed done stock shipped balance finished semi unpacked",
}
COUNTED_UNITS = ("packs", "pieces", "bundles")

# In-house production stages. They do not apply to purchased material, so their columns are null.
PRODUCTION_STAGES = ("finished", "semi", "unpacked")

# A goods row has three sets of dimensions, each with its own volume coefficient (m3 per metre).
VOLUME_COLUMN_SETS = ("volume", "volume2", "volume3")
GOODS_MEASURES = ("shipped", "balance", "stock")


def _build_progress_exprs(unit: str) -> dict[str, str]:
    """Return SQL expressions for a unit's five measures, from ordered quantity and raw counters."""
    zero = "0L" if unit in COUNTED_UNITS else "0"
    counter_exprs = {
        measure: f"coalesce({unit}_{measure}, {zero})"
        for measure in ("done", "stock", "shipped")
    }
    return {
        **counter_exprs,
        "needed": f"({unit} - {counter_exprs['done']})",
        "balance": f"({unit} - {counter_exprs['shipped']})",
    }


def multi_unit_progress(lines: DataFrame) -> DataFrame:
    """Derive needed, done, stock, shipped and balance quantities in five units from raw counters.

    Piece quantities are null for lines that were not ordered by the piece. Metres shipped in
    separate loads count towards the metre measures only, not the volume.
    """
    meter_exprs = _build_progress_exprs("meters")
    load_meters_expr = "coalesce(load_meters_shipped, 0)"
    exprs_by_unit = {
        "packs": _build_progress_exprs("packs"),
        "square_meters": _build_progress_exprs("square_meters"),
        "meters": {
            **meter_exprs,
            "shipped": f"{meter_exprs['shipped']} + {load_meters_expr}",
            "balance": f"{meter_exprs['balance']} - {load_meters_expr}",
        },
        "volume": {
            measure: f"volume_coef * {expr}" for measure, expr in meter_exprs.items()
        },
        "pieces": {
            measure: f"IF(pieces IS NULL, NULL, {expr})"
            for measure, expr in _build_progress_exprs("pieces").items()
        },
    }
    return lines.withColumns(
        {
            f"{unit}_{measure}": F.expr(expr)
            for unit, exprs in exprs_by_unit.items()
            for measure, expr in exprs.items()
        }
    )


def bundle_progress(lines: DataFrame) -> DataFrame:
    """Convert each piece quantity to whole bundles; null for lines that are not bundled."""
    bundle_size_expr = "IF(bundle_size IN (0, 1), NULL, bundle_size)"
    suffixes = ["", *(f"_{measure}" for measure in _build_progress_exprs("pieces"))]
    return lines.selectExpr(
        "*",
        *(
            f"pieces{suffix} DIV {bundle_size_expr} AS bundles{suffix}"
            for suffix in suffixes
        ),
    )


def outstanding_value(lines: DataFrame) -> DataFrame:
    """Add `total_needed`, the value of the metres not yet received."""
    return lines.withColumn("total_needed", F.expr("meters_needed * meter_price"))


def get_contract_terms(src: Extracts) -> DataFrame:
    """Return each contract's `trader` and `payment_condition`, preferring seller-side values."""
    traders = get_code_list(src, "user").selectExpr("id", "name AS trader")
    terms = get_code_list(src, "payment_condition").selectExpr(
        "id", "name AS payment_condition"
    )
    return (
        src["trade_contract"]
        .transform(
            join_on_fallback_key, traders, "user_id_trader_seller", "user_id_trader"
        )
        .transform(
            join_on_fallback_key,
            terms,
            "payment_condition_id_seller",
            "payment_condition_id",
        )
        .selectExpr("id AS contract_id", "trader", "payment_condition")
    )


def build_delivery_fulfillment_report(src: Extracts) -> DataFrame:
    """Return purchase lines whose contract exists, with source columns and progress in six units.

    `active` is based on the raw counters, so unlike the mart's `is_active` it stays true for a line
    without counters even if no packs were ordered.
    """
    lines = filter_purchase_lines(src["contract_delivery"])
    placeholder_types = {
        f"{unit}_{stage}": "bigint" if unit in COUNTED_UNITS else QUANTITY
        for unit in REPORTED_MEASURES
        for stage in PRODUCTION_STAGES
    }
    report = (
        lookup(
            lines,
            broadcast_if_small(get_contract_terms(src)),
            "contract_id",
            how="inner",
        )
        .transform(join_fulfillment, src["delivery_filled"], key="id")
        .withColumn(
            "active", active_flag("finished", "packs", "packs_shipped", "packs_stock")
        )
        .transform(multi_unit_progress)
        .transform(bundle_progress)
        .transform(outstanding_value)
        .transform(null_placeholders, placeholder_types)
        .transform(spec_fallbacks, length_min2=("length_min", "length"))
    )
    quantity_columns = [
        f"{unit}_{measure}"
        for unit, measures in REPORTED_MEASURES.items()
        for measure in measures.split()
    ]
    quantity_columns.insert(quantity_columns.index("bundles_needed"), "bundles")
    return report.selectExpr(
        *map(quoted, lines.columns),
        "length_min2",
        *quantity_columns,
        *("active", "trader", "payment_condition", "total_needed"),
    )


def aggregate_goods_totals(lines: DataFrame, counters: DataFrame) -> DataFrame:
    """Aggregate purchase lines into a due date range and total quantities per goods row.

    A line with null `meters` contributes to the shipped total but not to the balance, so the
    balance cannot be derived from the other totals.
    """
    return (
        join_fulfillment(filter_purchase_lines(lines), counters, key="id")
        .groupBy("contract_goods_id")
        .agg(
            *(
                sum_or_zero(column).alias(column)
                for column in (*VOLUME_COLUMN_SETS, "meters")
            ),
            *(
                sum_or_zero(column).alias(column)
                for column in ("meters_shipped", "meters_stock")
            ),
            F.sum(F.expr(_build_progress_exprs("meters")["balance"])).alias(
                "meters_balance"
            ),
            F.min("due").alias("from_date"),
            F.max("due").alias("to_date"),
        )
    )


def goods_volumes(goods: DataFrame) -> DataFrame:
    """Convert shipped, balance and stock metres to unrounded volumes for each set of dimensions."""
    return goods.selectExpr(
        "*",
        *(
            f"meters_{measure} * {volume}_coef AS {volume}_{measure}"
            for volume in VOLUME_COLUMN_SETS
            for measure in GOODS_MEASURES
        ),
    )


def get_contract_parties(src: Extracts) -> DataFrame:
    """Return the contracts whose buyer (`account`) and `supplier` both exist."""
    contracts = src["trade_contract"].selectExpr(
        "id AS contract_id",
        "number_full AS contract",
        *("direction", "archived", "account_id_supplier", "account_id"),
    )
    for key, role in (("account_id", "account"), ("account_id_supplier", "supplier")):
        accounts = src["trade_account"].selectExpr(f"id AS {key}", f"name AS {role}")
        contracts = lookup(contracts, accounts, key, how="inner")
    return contracts


def build_contract_goods_report(src: Extracts) -> DataFrame:
    """Return ordered, shipped, balance and invoice totals per goods row that has purchase lines."""
    key = "contract_goods_id"
    totals = aggregate_goods_totals(src["contract_delivery"], src["delivery_filled"])
    report = (
        src["contract_goods"]
        .withColumnRenamed("id", key)
        .transform(join_aggregates, totals, key, "inner")
        .transform(join_aggregates, summarize_invoices(src["goods_invoice"]), key)
        .transform(
            lookup,
            broadcast_if_small(get_contract_parties(src)),
            "contract_id",
            how="inner",
        )
        .transform(join_lookups, src, ["treatment", "cert"])
        .transform(join_article, src)
        .transform(goods_volumes)
        .transform(
            spec_fallbacks, last_invoice_or_start=("last_invoice_date", "from_date")
        )
    )
    return report.selectExpr(
        f"{key} AS id",
        *("contract_id", "contract", "row_number", "height", "width"),
        *(
            f"{dimension}_fixed AS {dimension}"
            for dimension in ("height2", "width2", "height3", "width3")
        ),
        *("length_min", "length", "article_group_id", "article_group"),
        *(
            "treatment_name AS treatment",
            "cert_name AS cert",
            "invoice_count AS invoices",
        ),
        *("status_to_customer", "account_id", *VOLUME_COLUMN_SETS, "meters"),
        *(
            f"{unit}_{measure}"
            for unit in ("meters", *VOLUME_COLUMN_SETS)
            for measure in GOODS_MEASURES
        ),
        *("from_date", "to_date", "last_invoice_date", "last_invoice_or_start"),
        *("account", "supplier", "direction", "archived"),
    )
