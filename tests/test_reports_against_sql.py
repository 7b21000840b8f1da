"""Every report and run against the SQL statement beside it, and the shape of its plan."""

import re
from concurrent.futures import ThreadPoolExecutor
from operator import attrgetter

import pytest

from packyard.plans.catalog import REPORTS
from packyard.plans.mart import runs
from packyard.sources import folders
from packyard.sql import SQL_DIR, load_sql
from tests.support import get_query_plan, run_sql, get_sample_dir

REPORTS_WITH_SQL = sorted(set(REPORTS) & {path.stem for path in SQL_DIR.rglob("*.sql")})

# Estimates and models have no single right answer; their own tests bound the error.
APPROXIMATE_REPORTS = {
    "arrival_delay_estimate",
    "consumption_forecast",
    "frequent_descriptions",
    "late_delivery_risk",
    "packs_handled",
    "supplier_segments",
}

UNSCALABLE_PLAN_PATTERN = re.compile(
    r"CartesianProduct|BroadcastNestedLoopJoin|EvalPython|InPandas"
    r"|Window .*\n.*Sort .*\n.*Exchange SinglePartition"
)

RUNS = [
    runs.refresh_mart,
    runs.refresh_dry_run,
    runs.refresh_one_table,
    runs.mart_filter_layout,
    runs.mart_catalog_publish,
]


@pytest.fixture(
    scope="module",
    params=[*(REPORTS[name] for name in REPORTS_WITH_SQL), *RUNS],
    ids=attrgetter("__name__"),
)
def outcomes(request, spark, messy_dir, empty_dir):
    """One query on each kind of extracts. They run side by side, as planning takes most time."""
    query = request.param
    write = folders.write_and_read
    intermediates = {}

    def recording(rows, path):
        if rows.schema.simpleString() not in intermediates:
            intermediates[rows.schema.simpleString()] = get_query_plan(rows)
        return write(rows, path)

    def compute(source_dir):
        result = query(spark, source_dir)
        expected = run_sql(load_sql(query.__name__), source_dir)
        return (
            [get_query_plan(result), *intermediates.values()],
            result.toArrow(),
            expected,
        )

    sources = {
        "sample": get_sample_dir("sf0.01"),
        "messy": messy_dir,
        "empty": empty_dir,
    }
    with pytest.MonkeyPatch.context() as patch, ThreadPoolExecutor() as pool:
        patch.setattr(folders, "write_and_read", recording)
        return {kind: pool.submit(compute, folder) for kind, folder in sources.items()}


@pytest.mark.parametrize("name", sorted(APPROXIMATE_REPORTS))
def test_estimate_on_empty_extracts(spark, empty_dir, name):
    assert REPORTS[name](spark, empty_dir).collect() == []
