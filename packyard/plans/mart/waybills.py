"""Material arrival dates derived from waybills."""

from pyspark.sql import DataFrame
from pyspark.sql.functions import count, expr

from packyard.functions.text import waybill_number
from packyard.operators.joins import lookup
from packyard.sources.extracts import Extracts

# Many waybills never get an arrival date, so fall back to the sent date.
EFFECTIVE_ARRIVAL = "coalesce(arrival_date, sentdate)"


def get_waybills(src: Extracts) -> DataFrame:
    """Return waybills with mart column names and `purchase_waybill_id` as the join key to packs."""
    number_col = waybill_number("number_prefix", "number", "number_suffix")
    return (
        src["purchase_waybill"]
        .withColumn("waybill_number", number_col)
        .selectExpr(
            "id AS purchase_waybill_id",
            "id AS waybill_id",
            "waybill_number",
            "number_seller AS waybill_seller_number",
            "sentdate AS waybill_sent_date",
            "arrival_date AS waybill_arrival_date",
            f"{EFFECTIVE_ARRIVAL} AS effective_arrival_date",
        )
    )


def join_waybill(packs: DataFrame, src: Extracts) -> DataFrame:
    """Join waybill and arrival columns to packs. Unmatched packs get an empty waybill number."""
    joined = lookup(packs, get_waybills(src), "purchase_waybill_id", "product_id")
    return joined.withColumn("waybill_number", expr("coalesce(waybill_number, '')"))


def aggregate_line_arrivals(src: Extracts) -> DataFrame:
    """Count the `packs` delivered per purchase line and waybill, excluding undated waybills.

    Packs are aggregated before the join to avoid shuffling individual pack rows.
    """
    pack_counts = (
        src["product"]
        .selectExpr("purchase_contract_row_id AS order_line_id", "purchase_waybill_id")
        .filter("order_line_id IS NOT NULL")
        .groupBy("order_line_id", "purchase_waybill_id")
        .agg(count("*").alias("packs"))
    )
    dated_waybills = get_waybills(src).filter("effective_arrival_date IS NOT NULL")
    return lookup(pack_counts, dated_waybills, "purchase_waybill_id", how="inner")
