"""Queries that compute the mart's tables, column subsets, views and reports from extracts."""

from datetime import datetime

from pyspark.sql import DataFrame, SparkSession

from packyard.operators.pack_rules import add_arrival_timeliness
from packyard.operators.shaping import cast_report_types, top_row_per_key
from packyard.plans.mart import lines, packs, reports
from packyard.plans.mart.waybills import join_waybill
from packyard.settings import OWN_WAREHOUSE, REPORT_TIME, STOCK_SEARCH_URL
from packyard.sources.extracts import ParquetExtracts


def purchase_order_lines(
    spark: SparkSession, source_dir: str, as_of: datetime = REPORT_TIME
) -> DataFrame:
    """Return every unarchived purchase line with its contract, progress, timing and invoices."""
    return cast_report_types(
        lines.build_purchase_order_lines(ParquetExtracts(spark, source_dir), as_of)
    )


def purchase_material_products(
    spark: SparkSession, source_dir: str, own_stock_id: int = OWN_WAREHOUSE
) -> DataFrame:
    """Return each purchased pack and length with order, arrival, status, job, sale and location."""
    src = ParquetExtracts(spark, source_dir)
    return cast_report_types(packs.purchase_material_products(src, own_stock_id))


def goods_specifications(spark: SparkSession, source_dir: str) -> DataFrame:
    """Return every goods row with its dimensions, article, code names and invoice summary."""
    return _select_report_columns(
        lines.build_enriched_goods(ParquetExtracts(spark, source_dir)),
        """contract_goods_id goods_row_number height width length_min length article_group_id
        article_group article_name article_type_id species_name grade_name treatment_name
        cert_name quality material_spec invoice_count first_invoice_date last_invoice_date""",
    )


def order_line_progress(spark: SparkSession, source_dir: str) -> DataFrame:
    """Return received, stock, shipped and pending quantities per purchase line, archived or not."""
    src = ParquetExtracts(spark, source_dir)
    return _select_report_columns(
        lines.with_progress(lines.get_purchase_lines(src), src),
        """order_line_id received_packs received_meters stock_packs stock_meters shipped_packs
        shipped_meters pending_packs pending_meters balance_packs balance_meters received_volume
        stock_volume pending_volume fulfillment_pct is_active""",
    )


def order_line_timing(
    spark: SparkSession, source_dir: str, as_of: datetime = REPORT_TIME
) -> DataFrame:
    """Return each purchase line's overdue status and its first and last pack arrival dates."""
    src = ParquetExtracts(spark, source_dir)
    return _select_report_columns(
        lines.with_arrivals(
            lines.with_progress_and_timing(lines.get_purchase_lines(src), src, as_of),
            src,
        ),
        """order_line_id snapshot_date is_overdue days_since_due first_arrival_date
        last_arrival_date days_first_arrival_vs_due""",
    )


def pack_purchase_lineage(spark: SparkSession, source_dir: str) -> DataFrame:
    """Return each purchased pack with its order line, specification, contract and supplier."""
    src = ParquetExtracts(spark, source_dir)
    return _select_report_columns(
        packs.join_pack_lineage(packs.get_purchased_packs(src), src),
        """product_id order_line_id order_line_number order_due_date order_meters order_finished
        price_m3 purchase_contract_id purchase_contract_number purchase_order_number
        purchase_contract_date purchase_contract_archived supplier_id supplier_name spec_height
        spec_width spec_length_min spec_length""",
    )


def pack_arrival_timeliness(spark: SparkSession, source_dir: str) -> DataFrame:
    """Return each purchased pack's waybill, arrival date and days late."""
    src = ParquetExtracts(spark, source_dir)
    packs_with_waybill = join_waybill(
        packs.join_line_terms(packs.get_purchased_packs(src), src), src
    )
    return _select_report_columns(
        add_arrival_timeliness(packs_with_waybill),
        """product_id waybill_id waybill_number waybill_seller_number waybill_sent_date
        waybill_arrival_date effective_arrival_date days_late is_on_time""",
    )


def pack_whereabouts(spark: SparkSession, source_dir: str) -> DataFrame:
    """Return each purchased pack's warehouse, production job, sale and customer."""
    src = ParquetExtracts(spark, source_dir)
    packs_with_job = packs.join_production_work(packs.get_purchased_packs(src), src)
    return _select_report_columns(
        packs.join_sales_and_location(packs_with_job, src),
        """product_id processing_work_received processing_step_used work_in_number work_in_status
        work_in_archived sales_contract_id sales_contract_number sales_order_number customer_id
        customer_name sales_delivery_id sales_delivery_due sales_delivery_number stock_account_id
        stock_name""",
    )


def pack_main_length(spark: SparkSession, source_dir: str) -> DataFrame:
    """Return one row per pack: the piece record with the largest volume, ties broken by length."""
    pieces = ParquetExtracts(spark, source_dir)["product_piece"]
    main_pieces = top_row_per_key(
        pieces, ["product_id"], ["volume_purchase", "length"], "piece_rows"
    )
    return cast_report_types(
        main_pieces.selectExpr(
            "product_id",
            "length AS main_length",
            "volume_purchase AS main_volume_m3",
            "piece_rows",
        )
    )


def delivery_fulfillment_report(spark: SparkSession, source_dir: str) -> DataFrame:
    """Return each purchase line with all its source columns and its progress in six units."""
    src = ParquetExtracts(spark, source_dir, as_found=["contract_delivery"])
    return cast_report_types(reports.build_delivery_fulfillment_report(src))


def contract_goods_report(spark: SparkSession, source_dir: str) -> DataFrame:
    """Aggregate purchase lines per goods row: due date range, volumes and invoicing."""
    return cast_report_types(
        reports.build_contract_goods_report(ParquetExtracts(spark, source_dir))
    )


def _select_report_columns(rows: DataFrame, columns: str) -> DataFrame:
    return cast_report_types(rows.selectExpr(*columns.split()))
