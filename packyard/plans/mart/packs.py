"""Build the pack table from composable transformations. Reports apply only those they need.

Every foreign key of a pack is nullable and may be unmatched. The pack is always kept, with nulls
from that join onward. Only packs that were never measured are excluded from the table.
"""

from collections.abc import Callable
from functools import partial

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count

from packyard.functions.text import clean_comment, contract_number
from packyard.operators.filters import filter_free_stock, filter_purchased_packs
from packyard.operators.joins import (
    SaltedJoin,
    broadcast_if_small,
    join_aggregates,
    lookup,
)
from packyard.operators.pack_rules import (
    add_arrival_timeliness,
    add_lifecycle_flags,
    material_status,
)
from packyard.operators.placement import TASK, Placement, distinct_links
from packyard.plans.mart.codes import get_code_list, join_lookups
from packyard.plans.mart.lines import (
    IS_MART_LINE,
    get_delivery_lines,
    get_goods_rows,
    join_contract_chain,
)
from packyard.plans.mart.schemas import PACK_SCHEMA
from packyard.plans.mart.waybills import join_waybill
from packyard.settings import OWN_WAREHOUSE
from packyard.sources.conform import select_schema_columns
from packyard.sources.extracts import Extracts


def get_all_packs(src: Extracts) -> DataFrame:
    """Return purchased and produced packs with their raw columns and the mart's aliases."""
    return (
        src["product"]
        .withColumn("product_comment", clean_comment("comment"))
        .selectExpr(
            "* EXCEPT (id)",
            "id AS product_id",
            "number1 AS product_label",
            "number2 AS product_number2",
            "height_purchase AS actual_height",
            "width_purchase AS actual_width",
            "wrote_off AS is_wrote_off",
            "actual_used AS consumed_at",
            "bron AS is_reserved_bron",
            "processing_work_id_in AS processing_work_received",
            "processing_step_id_used AS processing_step_used",
            "account_id_stock AS stock_account_id",
            "done AS is_done",
            "fn AS is_finished_good",
            "wr_created AS product_created_at",
            "wr_modified AS product_modified_at",
            "invoice_id AS purchase_invoice_id",
            "invoice_row_id AS purchase_invoice_row_id",
        )
    )


def get_purchased_packs(src: Extracts) -> DataFrame:
    """Return purchased packs, including unmeasured ones."""
    return filter_purchased_packs(get_all_packs(src))


def get_free_packs(src: Extracts, own_stock_id: int = OWN_WAREHOUSE) -> DataFrame:
    """Return purchased packs that are free (unallocated) stock, including unmeasured ones."""
    return filter_free_stock(material_status(get_purchased_packs(src), own_stock_id))


def join_pack_lineage(
    packs: DataFrame,
    src: Extracts,
    lines: DataFrame | None = None,
    bare_links: bool = False,
    **from_mart: str,
) -> DataFrame:
    """Join each pack to its purchase line and that line's specification, contract and supplier.

    Lines are not filtered by their flags, so a matched line may be absent from the order-line
    table. `from_mart` maps aliases to extra columns of `lines`, an enriched version of
    `get_delivery_lines`. These are null unless the line is in that table, as with a second join.

    By default, full pack rows are shuffled once and joined to the pre-joined lineage of all lines.
    Set `bare_links` when `packs` holds only join keys. Those rows are narrower than the lineage,
    so they are joined to their line first and then to the remaining tables.
    """
    join_key = "purchase_contract_row_id"
    lines = get_delivery_lines(src) if lines is None else lines
    lines = lines.withColumn(join_key, col("order_line_id"))
    columns = (
        *("order_line_id", "order_line_number", "order_due_date", "price_m3"),
        "ordered_meters AS order_meters",
        "is_finished AS order_finished",
        *(
            f"{dimension} AS spec_{dimension}"
            for dimension in ("height", "width", "length_min", "length")
        ),
        *(f"{code} AS spec_{code}" for code in ("species_id", "grade_id", "cert_id")),
        *("purchase_contract_id", "purchase_contract_number", "purchase_order_number"),
        "contract_sent_date AS purchase_contract_date",
        *("purchase_contract_archived", "supplier_id", "supplier_name"),
        *(
            f"IF({IS_MART_LINE}, {column}, NULL) AS {alias}"
            for alias, column in from_mart.items()
        ),
    )

    def build_lineage(df: DataFrame, *passthrough_columns: str) -> DataFrame:
        return join_contract_chain(df, get_goods_rows(src), src, "left").selectExpr(
            *passthrough_columns, *columns
        )

    if bare_links:
        return build_lineage(
            lookup(packs, lines, join_key, "product_id"), *packs.columns
        )
    return lookup(
        packs,
        broadcast_if_small(build_lineage(lines, join_key)),
        join_key,
        "product_id",
    )


def join_line_terms(packs: DataFrame, src: Extracts) -> DataFrame:
    """Add only the purchase line's due date and price, which takes one join instead of four."""
    terms = src["contract_delivery"].selectExpr(
        "id AS purchase_contract_row_id", "due AS order_due_date", "price_m3"
    )
    return lookup(packs, terms, "purchase_contract_row_id", "product_id")


def join_delivery(
    packs: DataFrame,
    src: Extracts,
    join_via_keys: Callable[..., DataFrame] | None = None,
) -> DataFrame:
    """Add each pack's supplier, purchase order, arrival date and arrival delay.

    For packs that must not be reshuffled, `join_via_keys(packs, enrich, join_key)` applies `enrich`
    to their join keys only and joins the result back. The waybill and line lookups then run
    independently, so neither shuffles the other's columns.
    """
    if join_via_keys is None:
        return add_arrival_timeliness(join_pack_lineage(join_waybill(packs, src), src))
    packs_with_waybill = join_via_keys(packs, join_waybill, "purchase_waybill_id")
    join_lineage = partial(join_pack_lineage, bare_links=True)
    return add_arrival_timeliness(
        join_via_keys(packs_with_waybill, join_lineage, "purchase_contract_row_id")
    )


def get_production_jobs(src: Extracts) -> DataFrame:
    """Return production jobs with their status name as `work_status`."""
    statuses = get_code_list(src, "enum").selectExpr(
        "id AS work_status_id", "name AS work_status"
    )
    return src["processing_work"].join(statuses, "work_status_id", "left")


def join_production_work(packs: DataFrame, src: Extracts) -> DataFrame:
    """Join the production job that receives the pack as input."""
    jobs = get_production_jobs(src).selectExpr(
        "id AS processing_work_received",
        "number AS work_in_number",
        "work_status AS work_in_status",
        "archived AS work_in_archived",
    )
    return lookup(
        packs, broadcast_if_small(jobs), "processing_work_received", "product_id"
    )


def join_customer(packs: DataFrame, src: Extracts) -> DataFrame:
    """Join the sales contract that the pack references, and its customer."""
    customers = src["trade_account"].selectExpr(
        "id AS account_id", "id AS customer_id", "name AS customer_name"
    )
    contracts = (
        src["trade_contract"]
        .withColumn("sales_contract_number", contract_number("number_prefix", "number"))
        .selectExpr(
            "id AS contract_id",
            "id AS sales_contract_id",
            "sales_contract_number",
            "order_number AS sales_order_number",
            "account_id",
        )
    )
    contracts = lookup(contracts, customers, "account_id", "contract_id")
    return lookup(packs, broadcast_if_small(contracts), "contract_id", "product_id")


def join_sales_line(packs: DataFrame, src: Extracts) -> DataFrame:
    """Join the sales line that the pack references. It is not a fallback for a missing contract."""
    lines = src["contract_delivery"].selectExpr(
        "id AS contract_delivery_id",
        "id AS sales_delivery_id",
        "delivery_number AS sales_delivery_number",
        "due AS sales_delivery_due",
    )
    return lookup(packs, lines, "contract_delivery_id", "product_id")


def join_sales_and_location(packs: DataFrame, src: Extracts) -> DataFrame:
    """Join the pack's warehouse, sales line, sales contract and customer."""
    warehouses = src["trade_account"].selectExpr(
        "id AS stock_account_id", "name AS stock_name"
    )
    packs_with_warehouse = lookup(packs, warehouses, "stock_account_id", "product_id")
    return join_customer(join_sales_line(packs_with_warehouse, src), src)


def get_measured_lengths(src: Extracts) -> DataFrame:
    """Return each piece record's length in whole millimetres and its measured volume."""
    return src["product_piece"].selectExpr(
        "product_id",
        "bigint(length) AS actual_length_mm",
        "volume_purchase AS actual_volume_m3",
    )


def with_mixed_length_flag(salted_lengths: DataFrame) -> DataFrame:
    """Add `is_mixed_length`: 1 if the pack has multiple piece records, even identical ones.

    Records are counted per salt (`share`) to reuse the shuffle required by the join to the packs.
    """
    record_count = count("*").over(Window.partitionBy("product_id", "share"))
    is_mixed = (record_count > 1) | col("shares").isNotNull()
    return salted_lengths.withColumn("is_mixed_length", is_mixed.cast("int"))


def join_pack_lengths(
    packs: DataFrame, lengths: DataFrame, by_shuffle: bool = False
) -> DataFrame:
    """Join packs to their piece records, one row per record. Unmeasured packs are dropped.

    `by_shuffle` hints a sort-merge join, so that Spark does not broadcast a million pieces just
    because their files are small.
    """
    salted_join = SaltedJoin(lengths, "product_id")
    pieces = salted_join.deal(lengths)
    if by_shuffle:
        pieces = pieces.hint("merge")
    return pieces.join(salted_join.repeat(packs), salted_join.keys).drop(
        "share", "shares"
    )


def aggregate_pack_measurements(lengths: DataFrame, *group_columns: str) -> DataFrame:
    """Aggregate record count, total volume and min/max length by pack and `group_columns`."""
    return lengths.groupBy("product_id", *group_columns).agg(
        count("*").alias("piece_rows"),
        F.sum("actual_volume_m3").alias("measured_m3"),
        F.min("actual_length_mm").alias("shortest_mm"),
        F.max("actual_length_mm").alias("longest_mm"),
    )


def join_measurements(packs: DataFrame, src: Extracts, how: str = "inner") -> DataFrame:
    """Join the per-pack metrics from `aggregate_pack_measurements`.

    The result has one row per pack, so reports can count packs without a distinct count.
    Unmeasured packs are dropped unless `how` is "left".
    """
    return join_aggregates(
        packs, aggregate_pack_measurements(get_measured_lengths(src)), "product_id", how
    )


def purchase_material_products(
    src: Extracts, own_stock_id: int = OWN_WAREHOUSE
) -> DataFrame:
    """Build the pack table: one row per purchased pack and measured length.

    The pack columns are shuffled once, partitioned by creation month and by purchase line, or by
    waybill if the line key is skewed or null. Only each partition's distinct foreign keys go
    through the lookups. The lookup results and the pieces are co-partitioned with the packs, so
    the output is already partitioned for writing.
    """
    packs = add_lifecycle_flags(material_status(get_purchased_packs(src), own_stock_id))
    lengths = get_measured_lengths(src)
    salted_join = SaltedJoin(lengths, "product_id")
    placement = Placement(packs, ["trunc(product_created_at, 'month')"])
    routing = SaltedJoin(packs, "purchase_contract_row_id", "purchase_waybill_id")
    routed_packs = routing.route(packs, "product_id")
    assigned_packs = placement.assign(
        salted_join.repeat(routed_packs), "route", "share"
    )

    def join_via_keys(
        partitioned_df: DataFrame, enrich: Callable[..., DataFrame], *join_keys: str
    ) -> DataFrame:
        lookup_df = enrich(
            distinct_links(assigned_packs, join_keys, "product_id"), src
        ).drop("product_id")
        return placement.join(partitioned_df, lookup_df, join_keys)

    # Based on compressed file sizes, Spark would otherwise broadcast millions of pieces or packs.
    pieces = with_mixed_length_flag(salted_join.deal(lengths)).hint("merge")
    pieces = pieces.join(
        assigned_packs.select(TASK, *salted_join.keys), salted_join.keys
    )
    # Run the only join that requires a sort first, while the rows are still narrow.
    enriched = placement.join(
        placement.send(assigned_packs), pieces, salted_join.keys, many=True
    )
    enriched = join_via_keys(enriched, join_production_work, "processing_work_received")
    enriched = join_via_keys(
        enriched,
        join_sales_and_location,
        "contract_delivery_id",
        "contract_id",
        "stock_account_id",
    )
    return select_schema_columns(
        join_lookups(join_delivery(enriched, src, join_via_keys), src), PACK_SCHEMA
    )
