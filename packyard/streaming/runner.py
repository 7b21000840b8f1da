"""Helpers for reading file streams and starting streaming queries."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import DataStreamWriter, StreamingQuery

from packyard.sources.folders import held
from packyard.sources.layout import Layout
from packyard.sources.schemas import EXTRACT_SCHEMAS
from packyard.sources.tables import StoredTable


def read_file_stream(
    spark: SparkSession,
    table_name: str,
    source_dir: str,
    max_files_per_trigger: int | None = None,
) -> DataFrame:
    """Stream Parquet files from a directory using the table's declared schema."""
    reader = spark.readStream.schema(EXTRACT_SCHEMAS[table_name])
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", max_files_per_trigger)
    return reader.parquet(str(source_dir))


def start(
    writer: DataStreamWriter, target: str, trigger_interval: str | None
) -> StreamingQuery:
    """Start the query on an interval such as "1 minute", or with `availableNow` if none is set."""
    trigger = (
        {"processingTime": trigger_interval}
        if trigger_interval
        else {"availableNow": True}
    )
    return (
        writer.option("checkpointLocation", f"{target}/_checkpoint")
        .trigger(**trigger)
        .start()
    )


def upsert_updates(
    aggregates: DataFrame,
    keys: tuple[str, ...],
    target: str,
    trigger_interval: str | None,
) -> StreamingQuery:
    """Upsert a streaming aggregate into the table at `target`, keeping one row per key."""
    table = StoredTable(aggregates.sparkSession, target, Layout(sort_by=keys))
    table.create_if_missing(aggregates.schema)

    def upsert_batch(batch_df: DataFrame, _batch_id: int) -> None:
        # Do not skip replayed batches: Spark only commits its state if the batch is consumed,
        # and the upsert is idempotent.
        with held(batch_df) as updates:
            table.upsert(updates, keys)

    return start(
        aggregates.writeStream.outputMode("update").foreachBatch(upsert_batch),
        target,
        trigger_interval,
    )
