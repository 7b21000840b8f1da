"""Production reports, computed from a directory of extracts."""

from collections.abc import Iterable

from pyspark.sql import DataFrame, SparkSession

from packyard.operators.filters import lookup_by_key
from packyard.operators.pack_rules import material_status
from packyard.operators.shaping import cast_report_types
from packyard.plans.mart import packs
from packyard.plans.production import costing, jobs, tracing
from packyard.sources.extracts import Extracts, ParquetExtracts


def production_job_lookup(
    spark: SparkSession,
    source_dir: str,
    job_ids: DataFrame | Iterable[int] | None = None,
) -> DataFrame:
    """Return full records for `job_ids`, defaulting to jobs with unconsumed purchased packs."""
    src = ParquetExtracts(spark, source_dir)
    lookup_ids = (
        jobs.find_jobs_holding_material(src["product"]) if job_ids is None else job_ids
    )
    return lookup_by_key(src["processing_work"], "id", lookup_ids)


def production_job_yield(spark: SparkSession, source_dir: str) -> DataFrame:
    """Report each job's inputs, outputs, yield and number of inputs not recorded as consumed."""
    src = ParquetExtracts(spark, source_dir)
    return cast_report_types(
        jobs.compute_job_yield(
            packs.get_production_jobs(src), _get_packs_with_job_roles(src)
        )
    )


def stranded_job_inputs(spark: SparkSession, source_dir: str) -> DataFrame:
    """List purchased packs that a finished or archived job neither consumed nor returned."""
    src = ParquetExtracts(spark, source_dir)
    packs_with_jobs = packs.join_production_work(
        material_status(packs.get_purchased_packs(src)), src
    )
    return cast_report_types(
        jobs.find_unconsumed_inputs(packs.join_line_terms(packs_with_jobs, src))
    )


def pack_origins(spark: SparkSession, source_dir: str) -> DataFrame:
    """Trace each pack produced in-house back to the purchased packs it may contain."""
    return tracing.trace_pack_origins(
        _get_packs_with_job_roles(ParquetExtracts(spark, source_dir))
    )


def supplier_recall_reach(spark: SparkSession, source_dir: str) -> DataFrame:
    """Report the customers affected by a recall of each supplier's material, resold or processed."""
    src = ParquetExtracts(spark, source_dir)
    enriched_packs = packs.join_customer(
        packs.join_pack_lineage(_get_packs_with_job_roles(src), src), src
    )
    return tracing.compute_recall_reach(enriched_packs)


def production_lots(spark: SparkSession, source_dir: str) -> DataFrame:
    """Group packs whose material may have been mixed into lots to hold or certify together."""
    return tracing.production_lots(
        _get_packs_with_job_roles(ParquetExtracts(spark, source_dir))
    )


def material_cost_rollup(spark: SparkSession, source_dir: str) -> DataFrame:
    """Roll up the raw material cost of each pack produced in-house across all production steps."""
    src = ParquetExtracts(spark, source_dir)
    return costing.roll_up_costs(
        packs.join_line_terms(_get_packs_with_job_roles(src), src)
    )


def sales_contract_profitability(spark: SparkSession, source_dir: str) -> DataFrame:
    """Compare each sales contract's shipped revenue with its material cost, resold or produced."""
    src = ParquetExtracts(spark, source_dir)
    sales_prices = src["contract_delivery"].selectExpr(
        "id contract_delivery_id", "price_m3 sales_price_m3"
    )
    priced_packs = packs.join_line_terms(_get_packs_with_job_roles(src), src)
    return cast_report_types(
        costing.compute_contract_profitability(
            priced_packs, sales_prices, src["trade_contract"]
        )
    )


def _get_packs_with_job_roles(src: Extracts) -> DataFrame:
    return jobs.with_job_roles(packs.get_all_packs(src))
