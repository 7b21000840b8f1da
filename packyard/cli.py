"""Command-line interface for scheduled and ad hoc jobs. See `python -m packyard --help`."""

import argparse
import inspect
import json
import logging
from collections.abc import Collection, Mapping, Sequence
from datetime import date, datetime
from pathlib import Path

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, SparkSession

from packyard.plans.catalog import REPORTS
from packyard.plans.mart.refresh import TABLE_CHOICES, RefreshFailed, refresh_mart
from packyard.plans.mart.serving import refresh_and_serve, serve_mart
from packyard.plans.mart.store import KEYS, PACKS, Mart
from packyard.plans.quality.reconciliation import reconcile_volumes
from packyard.session import build_session
from packyard.settings import OWN_WAREHOUSE, STOCK_SEARCH_URL
from packyard.sources.conform import SchemaMismatch
from packyard.sources.extracts import Extracts, ParquetExtracts
from packyard.sources.folders import create_scratch_folder
from packyard.sources.jdbc import Database, DatabaseUnavailable
from packyard.sources.order_system import ingest_extracts
from packyard.sources.schemas import EXTRACT_SCHEMAS
from packyard.sources.tables import TableNotFound

log = logging.getLogger("packyard")

# Environment variable prefixes for the source and serving database connection settings.
SOURCE_DATABASE = "PACKYARD_SOURCE"
SERVING_DATABASE = "PACKYARD_SERVING"

# These exceptions have self-explanatory messages, so they are logged without a traceback.
EXPECTED_FAILURES = (
    AnalysisException,
    DatabaseUnavailable,
    RefreshFailed,
    SchemaMismatch,
    TableNotFound,
)

OPTIONS = {
    "name": {
        "choices": sorted(REPORTS),
        "metavar": "NAME",
        "help": "one of: %(choices)s",
    },
    "statement": {"help": "Spark SQL over the mart's tables and views"},
    "--source": {"required": True, "help": "folder of extracts"},
    "--target": {"required": True, "help": "folder of the mart"},
    "--locations": {
        "type": Path,
        "help": "JSON file that maps relations to tables or queries",
    },
    "--without": {
        "nargs": "+",
        "choices": EXTRACT_SCHEMAS,
        "default": (),
        "metavar": "EXTRACT",
    },
    "--table": {"choices": list(TABLE_CHOICES), "default": "all"},
    "--dry-run": {
        "action": "store_true",
        "help": "compute everything but store nothing",
    },
    "--as-of": {"type": datetime.fromisoformat, "help": "the clock, by default now"},
    "--own-stock-id": {
        "type": int,
        "default": OWN_WAREHOUSE,
        "help": "the own warehouse",
    },
    "--base-url": {
        "default": STOCK_SEARCH_URL,
        "help": "start of the stock search link",
    },
    "--train-before": {
        "type": datetime.fromisoformat,
        "help": "models learn up to here (the clock)",
    },
    "--forecast-from": {
        "type": date.fromisoformat,
        "help": "a forecast's first week (the clock's)",
    },
    "--database": {"help": "catalog database in which to give the mart lasting names"},
    "--schema": {"help": "database schema to load into"},
    "--output": {
        "help": "new folder for the whole result; without it the first rows are shown"
    },
}


def hourly(spark: SparkSession, args: argparse.Namespace) -> None:
    """Ingest, refresh and publish in one run. Reads the source database unless --source is set."""
    database = None if args.dry_run else Database.from_environment(SERVING_DATABASE)
    if args.source:
        src = ParquetExtracts(spark, args.source)
    else:
        src = _extract_source_tables(
            spark,
            create_scratch_folder(spark, "extracts"),
            args.locations,
            ["product_log"],
        )
    mart = Mart(
        spark,
        args.target or create_scratch_folder(spark, "mart"),
        args.base_url,
        args.database,
    )
    refresh_args = args.table, args.dry_run, args.as_of, args.own_stock_id, args.schema
    _log_published_counts(refresh_and_serve(src, mart, database, *refresh_args))


def land(spark: SparkSession, args: argparse.Namespace) -> None:
    """Ingest the order system's tables into a new extract directory."""
    _extract_source_tables(spark, args.source, args.locations, args.without)


def refresh(spark: SparkSession, args: argparse.Namespace) -> None:
    """Rebuild the mart tables from the extracts."""
    src = ParquetExtracts(spark, args.source)
    mart = (
        None if args.dry_run else Mart(spark, args.target, args.base_url, args.database)
    )
    refresh_mart(src, mart, args.table, args.dry_run, args.as_of, args.own_stock_id)


def serve(spark: SparkSession, args: argparse.Namespace) -> None:
    """Publish the mart tables to the serving database and recreate its views."""
    mart = Mart(spark, args.target, args.base_url)
    tables = TABLE_CHOICES[args.table]
    if not any(mart.table(name).exists() for name in tables):
        raise TableNotFound(args.target)
    _log_published_counts(
        serve_mart(
            mart, Database.from_environment(SERVING_DATABASE), args.schema, tables
        )
    )


def sql(spark: SparkSession, args: argparse.Namespace) -> None:
    """Run a Spark SQL statement against the stored mart."""
    Mart(spark, args.target, args.base_url).publish_views()
    _write_or_show(spark.sql(args.statement), args.output)


def reconcile(spark: SparkSession, args: argparse.Namespace) -> None:
    """List the packs and lengths whose volume differs between the extracts and the mart."""
    packs_df = Mart(spark, args.target).table(PACKS).read()
    reconciliation_df = reconcile_volumes(ParquetExtracts(spark, args.source), packs_df)
    _write_or_show(reconciliation_df.filter("verdict <> 'match'"), args.output)


def unused(spark: SparkSession, args: argparse.Namespace) -> None:
    """Print mart directories that no recent version references, for use by a retention job."""
    mart = Mart(spark, args.target)
    for name in KEYS:
        for folder in mart.table(name).unused_folders():
            print(folder)


def report(spark: SparkSession, args: argparse.Namespace) -> None:
    """Compute a report directly from the extracts."""
    report_fn = REPORTS[args.name]
    as_of = args.as_of or datetime.now()
    params = vars(args) | {
        "as_of": as_of,
        "train_before": args.train_before or as_of,
        "forecast_from": args.forecast_from or as_of.date(),
    }
    options = {
        name: params[name]
        for name in inspect.signature(report_fn).parameters
        if name in params
    }
    _write_or_show(report_fn(spark, args.source, **options), args.output)


# Options accepted by each command. Brackets make a normally required option optional.
COMMANDS = {
    hourly: """[--source] --locations [--target] --table --dry-run --as-of --own-stock-id
        --base-url --database --schema""",
    land: "--source --locations --without",
    refresh: "--source [--target] --table --dry-run --as-of --own-stock-id --base-url --database",
    serve: "--target --table --schema --base-url",
    sql: "statement --target --base-url --output",
    reconcile: "--source --target --output",
    unused: "--target",
    report: """name --source --as-of --train-before --forecast-from --own-stock-id --base-url
        --output""",
}


def parse_arguments(argv: Sequence[str] | None) -> argparse.Namespace:
    """Parse command-line arguments. The result's `run` attribute is the command's handler."""
    parser = argparse.ArgumentParser(prog="packyard")
    subparsers = parser.add_subparsers(dest="command", required=True)
    for command, flags in COMMANDS.items():
        subparser = subparsers.add_parser(command.__name__, help=command.__doc__)
        subparser.set_defaults(run=command)
        for flag in flags.split():
            name = flag.strip("[]")
            overrides = {"required": False} if "[" in flag else {}
            subparser.add_argument(name, **OPTIONS[name] | overrides)
    args = parser.parse_args(argv)
    if args.run is refresh and not (args.target or args.dry_run):
        parser.error("refresh needs --target or --dry-run")
    if args.run is hourly and args.database and not args.target:
        parser.error("lasting names need a lasting --target")
    return args


def main(argv: Sequence[str] | None = None) -> int:
    """Run a command and return its exit code: 0 on success, 1 on an expected failure."""
    args = parse_arguments(argv)
    logging.basicConfig(format="%(asctime)s %(name)s: %(message)s")
    log.setLevel(logging.INFO)
    try:
        args.run(build_session(), args)
    except EXPECTED_FAILURES as error:
        log.error("%s failed: %s", args.command, error)
        return 1
    return 0


def _extract_source_tables(
    spark: SparkSession, folder: str, locations: Path | None, without: Collection[str]
) -> Extracts:
    location_map = json.loads(locations.read_text()) if locations else None
    extract_names = [name for name in EXTRACT_SCHEMAS if name not in without]
    return ingest_extracts(
        spark,
        Database.from_environment(SOURCE_DATABASE),
        folder,
        location_map,
        extract_names,
    )


def _log_published_counts(row_counts: Mapping[str, int]) -> None:
    for name, row_count in row_counts.items():
        log.info("%s: served, %s rows", name, row_count)


def _write_or_show(rows: DataFrame, output: str | None) -> None:
    if output:
        rows.write.parquet(output)
    else:
        rows.show(truncate=40)
