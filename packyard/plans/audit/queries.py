"""Audit reports, computed from a directory of extracts."""

from collections.abc import Iterable, Sequence

from pyspark.sql import DataFrame, SparkSession

from packyard.operators.filters import lookup_by_key
from packyard.operators.pack_rules import add_lifecycle_flags, material_status
from packyard.operators.profiling import frequent_values, keyword_frequency
from packyard.operators.shaping import cast_report_types
from packyard.plans.audit import handling, work_log
from packyard.plans.mart.packs import get_all_packs, get_free_packs
from packyard.settings import OWN_WAREHOUSE
from packyard.sources.extracts import ParquetExtracts
from packyard.sources.folders import create_scratch_folder
from packyard.sources.tables import StoredTable

# Slightly below 0.5%, so that sketch error cannot exclude a description with a 0.5% share.
HOT_KEY_SHARE = 0.0045

# Raw fields relevant to a pack's status.
STATUS_FIELDS = """
    actual_used wrote_off shipment_id contract_delivery_id bron contract_id processing_work_id_in
    processing_work_id_out processing_step_id_made processing_step_id_used account_id_stock
""".split()


def pack_history(
    spark: SparkSession, source_dir: str, product_ids: Iterable[int] | None = None
) -> DataFrame:
    """Return the audit trail of all packs, or of the given ones, in the order it was recorded."""
    log = ParquetExtracts(spark, source_dir)["product_log"]
    return work_log.build_pack_history(_filter_by_product_ids(log, product_ids))


def pack_status_audit(
    spark: SparkSession,
    source_dir: str,
    product_ids: Iterable[int] | None = None,
    own_stock_id: int = OWN_WAREHOUSE,
) -> DataFrame:
    """Return the status, flags and underlying raw fields of all packs, or of the given ones."""
    packs = _filter_by_product_ids(
        get_all_packs(ParquetExtracts(spark, source_dir)), product_ids
    )
    status_fields_df = packs.selectExpr("product_id", *STATUS_FIELDS)
    return cast_report_types(
        add_lifecycle_flags(material_status(status_fields_df, own_stock_id))
    )


def work_keyword_frequency(
    spark: SparkSession,
    source_dir: str,
    keywords: Sequence[str] = work_log.WORK_KEYWORDS,
) -> DataFrame:
    """Count the audit log descriptions that mention production work, most frequent first."""
    log = ParquetExtracts(spark, source_dir)["product_log"]
    return keyword_frequency(log, "description", keywords)


def frequent_descriptions(
    spark: SparkSession, source_dir: str, min_share: float = HOT_KEY_SHARE
) -> DataFrame:
    """Find the most frequent audit log descriptions without requiring a keyword list."""
    log = ParquetExtracts(spark, source_dir)["product_log"]
    return frequent_values(log, "description", min_share)


def repeated_work_assignments(spark: SparkSession, source_dir: str) -> DataFrame:
    """The packs that the log shows as added to production work more than once."""
    return work_log.find_repeated_assignments(
        ParquetExtracts(spark, source_dir)["product_log"]
    )


def free_packs_logged_in_work(
    spark: SparkSession, source_dir: str, own_stock_id: int = OWN_WAREHOUSE
) -> DataFrame:
    """Return packs listed as free stock that the log still shows as assigned to a job."""
    src = ParquetExtracts(spark, source_dir)
    return work_log.filter_assigned_packs(
        get_free_packs(src, own_stock_id), src["product_log"]
    )


def pack_work_intervals(spark: SparkSession, source_dir: str) -> DataFrame:
    """Return the intervals during which each pack was assigned to a production job."""
    return work_log.build_work_intervals(
        ParquetExtracts(spark, source_dir)["product_log"]
    )


def packs_handled(
    spark: SparkSession, source_dir: str, target: str | None = None
) -> DataFrame:
    """Write monthly summaries, then estimate distinct packs per period from the summaries alone."""
    summary_table = StoredTable(
        spark, target or create_scratch_folder(spark, "handling")
    )
    log = ParquetExtracts(spark, source_dir)["product_log"]
    summary_table.overwrite(handling.build_monthly_summaries(log))
    return handling.packs_handled(summary_table.read())


def _filter_by_product_ids(
    rows: DataFrame, product_ids: Iterable[int] | None
) -> DataFrame:
    return (
        rows if product_ids is None else lookup_by_key(rows, "product_id", product_ids)
    )
