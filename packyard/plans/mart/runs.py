"""Entry points that load a mart from a folder of extracts and report on the run.

Without a `target`, they load into a scratch folder, so they are safe to use for test runs.
"""

import uuid
from collections.abc import Sequence
from datetime import date, datetime, timedelta

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import count, expr

from packyard.functions.aggregates import sum_or_zero
from packyard.operators.filters import filter_free_stock, filter_overdue, lookup_by_key
from packyard.operators.shaping import (
    cast_report_types,
    create_literal_df,
    quoted,
    union_all,
    union_segments,
)
from packyard.plans.mart import refresh
from packyard.plans.mart.schemas import MONTH_COLUMNS, by_month
from packyard.plans.mart.store import KEYS, ORDER_LINES, PACKS, Mart, build_views
from packyard.settings import OWN_WAREHOUSE, REPORT_TIME
from packyard.sources.extracts import Extracts, ParquetExtracts
from packyard.sources.folders import materialize, create_scratch_folder

OBJECT_SIZE_SCHEMA = """
    object_name string, object_kind string, row_count long, column_count long, bad_key_rows long
"""
TABLE_STATE_SCHEMA = """
    run_number long, table_name string, row_count long, loaded_at timestamp_ntz, overdue_rows long
"""

# A full load, followed a week later by a separate refresh of each table, one hour apart.
STAGGERED_RUNS = (
    ("all", REPORT_TIME - timedelta(weeks=1)),
    ("orders", REPORT_TIME),
    ("products", REPORT_TIME + timedelta(hours=1)),
)


def refresh_mart(
    spark: SparkSession,
    source_dir: str,
    target: str | None = None,
    table: str = "all",
    dry_run: bool = False,
    as_of: datetime = REPORT_TIME,
    own_stock_id: int = OWN_WAREHOUSE,
) -> DataFrame:
    """Refresh the mart and return row and column counts for each built table and each view.

    A table with `bad_key_rows` is not published. In that case the counts show what readers would
    have seen if it had been.
    """
    src = ParquetExtracts(spark, source_dir)
    mart = None if dry_run else _open_mart(spark, target)
    run = _refresh_allowing_rejection(src, mart, table, dry_run, as_of, own_stock_id)

    views = {name: df for name, df in run.visible.items() if name not in KEYS}
    if run.failures:
        views = build_views(
            {**run.visible, **{load.name: load.error.rows for load in run.failures}}
        )
    table_sizes = [
        (t.name, "table", t.row_count, t.column_count, t.bad_key_rows)
        for t in run.loads
    ]
    view_sizes = (
        df.selectExpr(
            f"'{name}' AS object_name",
            "'view' AS object_kind",
            "count(*) AS row_count",
            f"bigint({len(df.columns)}) AS column_count",
            "bigint(NULL) AS bad_key_rows",
        )
        for name, df in views.items()
    )
    return union_all(
        [create_literal_df(spark, table_sizes, OBJECT_SIZE_SCHEMA), *view_sizes]
    )


def refresh_dry_run(
    spark: SparkSession,
    source_dir: str,
    table: str = "all",
    as_of: datetime = REPORT_TIME,
) -> DataFrame:
    """Compute the tables in full and return their sizes, without needing or changing a target."""
    sizes = refresh_mart(spark, source_dir, table=table, dry_run=True, as_of=as_of)
    return sizes.selectExpr("object_name AS table_name", "row_count", "column_count")


def refresh_one_table(
    spark: SparkSession,
    source_dir: str,
    target: str | None = None,
    runs: Sequence[tuple[str, datetime]] = STAGGERED_RUNS,
) -> DataFrame:
    """Run each (table selection, as-of time) refresh and return the published state after each.

    A table that a run does not select keeps its rows and load timestamp, and the overdue view uses
    the order table's as-of time. A table that fails key validation is not written.
    """
    src = ParquetExtracts(spark, source_dir)
    mart = _open_mart(spark, target)
    states = [create_literal_df(spark, [], TABLE_STATE_SCHEMA)]
    for run_number, (table, as_of) in enumerate(runs, start=1):
        published = _refresh_allowing_rejection(src, mart, table, as_of=as_of).visible
        for name in sorted(KEYS.keys() & published.keys()):
            overdue_count = (
                published["v_overdue_orders"].count() if name == ORDER_LINES else "NULL"
            )
            state = published[name].selectExpr(
                f"bigint({run_number}) AS run_number",
                f"'{name}' AS table_name",
                "count(*) AS row_count",
                "max(etl_loaded_at) AS loaded_at",
                f"bigint({overdue_count}) AS overdue_rows",
            )
            states.append(state)
    return union_all(states)


def mart_filter_layout(
    spark: SparkSession,
    source_dir: str,
    target: str | None = None,
    supplier_id: int = 4,
    order_line_id: int = 1,
    as_of: datetime = REPORT_TIME,
) -> DataFrame:
    """Write both tables in their storage layout and return row count and volume per common filter.

    Keys are not validated. The filters select overdue lines, free packs, one supplier, one line,
    the lines due in the month of `as_of` and the packs that arrived in the previous month.
    """
    src = ParquetExtracts(spark, source_dir)
    mart = _open_mart(spark, target)

    def write_table(name: str) -> None:
        mart.table(name).overwrite(refresh.build_table(src, name, as_of), placed=True)

    refresh.for_each_table(spark, write_table, KEYS)
    published = mart.publish_views()
    lines = published[ORDER_LINES]
    packs = published[PACKS]
    free_packs = filter_free_stock(packs)
    this_month = as_of.date().replace(day=1)
    last_month = (this_month - timedelta(days=1)).replace(day=1)

    def read_month(table: str, month: date) -> DataFrame:
        return spark.table(by_month(table)).filter(
            f"{MONTH_COLUMNS[table]} = DATE '{month}'"
        )

    def summarize(df: DataFrame) -> DataFrame:
        volume_column = (
            "ordered_volume" if "ordered_volume" in df.columns else "actual_volume_m3"
        )
        return df.agg(
            count("*").alias("row_count"), sum_or_zero(volume_column).alias("volume_m3")
        )

    filtered_dfs = {
        "overdue_lines": filter_overdue(lines),
        "supplier_lines": lookup_by_key(lines, "supplier_id", [supplier_id]),
        "lines_due": read_month(ORDER_LINES, this_month),
        "free_packs": free_packs,
        "supplier_free_packs": lookup_by_key(free_packs, "supplier_id", [supplier_id]),
        "line_packs": lookup_by_key(packs, "order_line_id", [order_line_id]),
        "packs_arrived": read_month(PACKS, last_month),
    }
    summaries = {name: summarize(df) for name, df in filtered_dfs.items()}
    return cast_report_types(union_segments(summaries, "filter_name"))


def mart_catalog_publish(
    spark: SparkSession,
    source_dir: str,
    target: str | None = None,
    database: str | None = None,
    clocks: Sequence[datetime] = (REPORT_TIME - timedelta(weeks=1), REPORT_TIME),
) -> DataFrame:
    """Refresh a catalog-registered mart at each time in `clocks` and return final monthly counts.

    After every refresh, the counts are read by a separate session that is given only the database
    name. Without a `database`, a temporary one is created and dropped afterwards.
    """
    src = ParquetExtracts(spark, source_dir)
    reader_session = spark.newSession()
    mart = _open_mart(spark, target, database or f"mart_{uuid.uuid4().hex}")
    try:
        for as_of in clocks:
            _refresh_allowing_rejection(src, mart, as_of=as_of)
            monthly_counts = materialize(
                _count_rows_by_month(reader_session, mart.database), "reading"
            )
    finally:
        if not database:
            spark.sql(f"DROP DATABASE IF EXISTS {mart.database} CASCADE")
    return spark.read.parquet(*monthly_counts.inputFiles())


def _count_rows_by_month(reader_session: SparkSession, database: str) -> DataFrame:
    """Count total and overdue rows per table or view by arrival month, or else by due month."""

    def count_by_month(df: DataFrame) -> DataFrame:
        def resolve_column(*names: str, data_type: str) -> str:
            return next(
                (name for name in names if name in df.columns),
                f"CAST(NULL AS {data_type})",
            )

        date_expr = resolve_column(
            "effective_arrival_date", "order_due_date", data_type="date"
        )
        overdue_expr = resolve_column(
            "is_overdue", "order_is_overdue", data_type="bigint"
        )
        overdue_count_expr = (
            f"count_if({overdue_expr} = 1)"
            if overdue_expr in df.columns
            else overdue_expr
        )
        return df.groupBy(expr(f"trunc({date_expr}, 'month') AS data_month")).agg(
            count("*").alias("row_count"),
            expr(f"{overdue_count_expr} AS overdue_rows"),
            expr(
                f"max({resolve_column('etl_loaded_at', data_type='timestamp_ntz')}) AS loaded_at"
            ),
        )

    views = (
        reader_session.sql(f"SHOW VIEWS IN {quoted(database)}")
        .filter("NOT isTemporary")
        .collect()
    )
    view_names = {view.viewName for view in views} - set(map(by_month, KEYS))
    counts = {
        name: count_by_month(reader_session.table(f"{quoted(database)}.{name}"))
        for name in sorted(view_names)
    }
    return union_segments(counts, "object_name")


def _open_mart(
    spark: SparkSession, target: str | None, database: str | None = None
) -> Mart:
    return Mart(
        spark, target or create_scratch_folder(spark, "mart"), database=database
    )


def _refresh_allowing_rejection(
    src: Extracts, mart: Mart | None, *args, **kwargs
) -> refresh.Refresh:
    """Refresh the mart, reporting key validation failures in the result and raising any others."""
    try:
        return refresh.refresh_mart(src, mart, *args, **kwargs)
    except refresh.RefreshFailed as exc:
        if any(load.outcome != refresh.REJECTED for load in exc.refresh.failures):
            raise
        return exc.refresh
