"""Spend analysis: ordered value, open commitments and uninvoiced receipts."""

from pyspark.sql import DataFrame
from pyspark.sql.functions import count, count_distinct, expr, lit, year

from packyard.functions.aggregates import volume_value_stats, sum_or_zero
from packyard.functions.dates import month_start
from packyard.operators.ordered import running_totals
from packyard.sources.folders import materialize


def filter_priced_lines(lines: DataFrame) -> DataFrame:
    """Keep lines with a positive price, a positive volume and a non-null contract date."""
    return lines.filter(
        "price_m3 > 0 AND ordered_volume > 0 AND contract_sent_date IS NOT NULL"
    )


def open_commitments(fulfillment: DataFrame) -> DataFrame:
    """Aggregate outstanding amounts on active lines by trader, payment terms and due month.

    `fulfillment` is the delivery fulfillment report. Lines without a price do not contribute to
    `total_needed` and are counted in `unpriced_lines`.
    """
    return (
        fulfillment.filter("active AND meters_needed > 0")
        .groupBy("trader", "payment_condition", month_start("due").alias("due_month"))
        .agg(
            count("*").alias("open_lines"),
            count_distinct("contract_id").alias("open_contracts"),
            *(
                sum_or_zero(f"{x}_needed").alias(f"{x}_needed")
                for x in ("meters", "volume", "total")
            ),
            expr("count_if(meter_price IS NULL) AS unpriced_lines"),
        )
    )


def uninvoiced_receipts(packs: DataFrame) -> DataFrame:
    """Sum the value of measured packs received without an invoice, per supplier and month."""
    return (
        packs.filter(
            "purchase_invoice_id IS NULL AND effective_arrival_date IS NOT NULL"
        )
        .groupBy(
            "supplier_id", month_start("effective_arrival_date").alias("arrival_month")
        )
        .agg(
            count("*").alias("packs"),
            count_distinct("waybill_id").alias("waybills"),
            *volume_value_stats("measured_m3", "price_m3", "accrued_value"),
        )
    )


def rank_suppliers_by_spend(lines: DataFrame) -> DataFrame:
    """Rank suppliers by descending ordered value per contract year, with cumulative shares.

    There are few years and many suppliers, so each year is split into buckets and ranked in
    parallel rather than in a single task.
    """
    yearly_spend = materialize(
        filter_priced_lines(lines)
        .withColumn("contract_year", year("contract_sent_date"))
        .groupBy("contract_year", "supplier_id", "supplier_name")
        .agg(expr("CAST(sum(ordered_volume * price_m3) AS decimal(27,8)) AS spend")),
        "supplier-years",
    )
    order_by = [expr("-spend"), "supplier_id"]
    ranked = running_totals(
        yearly_spend, ["contract_year"], order_by, spend_rank=lit(1), spent="spend"
    )
    return ranked.selectExpr(
        *yearly_spend.columns,
        "spend_rank",
        "double(spend) / double(spent_total) AS spend_share",
        "double(spent) / double(spent_total) AS cumulative_share",
    )
