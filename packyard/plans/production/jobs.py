"""Inputs, outputs and yield of individual production jobs."""

from pyspark.sql import DataFrame
from pyspark.sql.functions import expr

from packyard.operators.filters import IS_PURCHASED, filter_purchased_packs
from packyard.operators.joins import join_aggregates
from packyard.operators.pack_rules import IN_PRODUCTION

# The terminal status of a production job.
FINISHED = "Finished"


def with_job_roles(packs: DataFrame) -> DataFrame:
    """Add `made_by` (producing job), `used_by` (consuming job) and `is_purchased` to each pack."""
    return packs.selectExpr(
        "*",
        "processing_work_id_out AS made_by",
        "processing_work_id_in AS used_by",
        f"{IS_PURCHASED} AS is_purchased",
    )


def build_job_edges(packs: DataFrame) -> DataFrame:
    """Build a `source` to `target` edge for each pack that moves between two different jobs.

    Any input of a job may end up in any of its outputs. Tracing therefore runs on the job graph,
    which is far smaller than the pack graph and avoids a cross join of inputs and outputs.
    """
    return packs.selectExpr("made_by AS source", "used_by AS target").filter(
        "source <> target"
    )


def find_jobs_holding_material(packs: DataFrame) -> DataFrame:
    """Return the ids of jobs with purchased inputs that are neither consumed nor written off."""
    unconsumed_packs = filter_purchased_packs(packs).filter(
        "actual_used IS NULL AND wrote_off IS NOT TRUE"
    )
    return unconsumed_packs.select("processing_work_id_in")


def find_unconsumed_inputs(packs: DataFrame) -> DataFrame:
    """Return packs still marked as in production although their job is finished or archived.

    Such a pack was either consumed without being recorded, or is still in the yard but not listed
    as available.
    """
    is_job_closed = f"work_in_archived OR work_in_status = '{FINISHED}'"
    return packs.filter(
        f"material_status = '{IN_PRODUCTION}' AND ({is_job_closed})"
    ).selectExpr(
        *("product_id", "product_label", "processing_work_received AS work_id"),
        *("work_in_number", "work_in_status", "work_in_archived"),
        *("volume AS volume_m3", "volume * price_m3 AS purchase_value"),
    )


def compute_job_yield(jobs: DataFrame, packs: DataFrame) -> DataFrame:
    """Aggregate inputs and outputs per job. Only inputs recorded as consumed count towards yield."""
    measures = {
        "input_packs": "count_if(is_input)",
        "unconsumed_packs": "count_if(is_input AND actual_used IS NULL)",
        "output_packs": "count_if(NOT is_input)",
        "consumed_m3": "sum(IF(is_input AND actual_used IS NOT NULL, volume, NULL))",
        "output_m3": "sum(IF(is_input, NULL, volume))",
    }
    job_totals = (
        packs.selectExpr(
            "*", "stack(2, used_by, true, made_by, false) AS (work_id, is_input)"
        )
        .groupBy("work_id")
        .agg(*(expr(f"{measure} AS {name}") for name, measure in measures.items()))
    )
    job_details = jobs.selectExpr(
        "id AS work_id", "number AS work_number", "work_status"
    )
    return (
        join_aggregates(job_details, job_totals, "work_id")
        .fillna(0, list(measures))
        .selectExpr(
            "*",
            "IF(consumed_m3 > 0, 100D * output_m3 / consumed_m3, NULL) AS yield_pct",
        )
    )
