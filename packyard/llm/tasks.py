"""Helpers for running Python functions on executors over size-bounded slices of Arrow batches."""

import io
import zipfile
from collections.abc import Callable, Iterable, Iterator, Sequence
from pathlib import Path
from weakref import WeakSet

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark import Broadcast
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import struct
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructField, StructType

import packyard
from packyard.llm.texts import Texts, lengths_to_offsets
from packyard.sources.folders import Folder, create_scratch_folder

# Intermediate arrays take tens of times more memory than the input text, so keep slices small.
SLICE_BYTES = 1 << 20
SLICE_ROWS = 1024

Columns = Sequence[pa.Array | np.ndarray | list]

_contexts_with_package: WeakSet = WeakSet()


def map_batches(
    df: DataFrame,
    func: Callable[[Iterator[pa.RecordBatch]], Iterable[Columns]],
    schema: StructType | str,
) -> DataFrame:
    """Apply `mapInArrow` with a function that yields sequences of columns in `schema` order."""
    distribute_package(df.sparkSession)
    spark_schema = StructType.fromDDL(schema) if isinstance(schema, str) else schema
    arrow_schema = to_arrow_schema(spark_schema)

    def process_partition(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        for columns in func(batches):
            yield pa.record_batch(list(columns), schema=arrow_schema)
        pa.default_memory_pool().release_unused()

    return df.mapInArrow(process_partition, spark_schema)


def map_texts(
    df: DataFrame,
    func: Callable[[Texts], Columns],
    schema: str,
    keep: Sequence[str] = ("doc_id",),
    text_col: str = "text",
    with_document: bool = False,
) -> DataFrame:
    """Apply `func` to a text column, producing one row per input row without a shuffle.

    The output has the columns in `keep`, followed by those in `schema`. `func` is called on slices
    of complete texts. `with_document` appends the input row as a `document` struct, so that
    callers can filter the input without a join or column name collisions.
    """
    source_df = df if with_document else df.select(*keep, text_col)
    struct_df = source_df.select(struct("*").alias("document"))
    fields = [StructField(name, source_df.schema[name].dataType) for name in keep]
    fields += StructType.fromDDL(schema).fields
    if with_document:
        fields.append(struct_df.schema["document"])

    def process_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[Columns]:
        for batch in batches:
            for row_slice, texts in iter_text_slices(batch["document"].field(text_col)):
                documents = batch["document"][row_slice]
                columns = [*map(documents.field, keep), *func(texts)]
                yield [*columns, documents] if with_document else columns

    return map_batches(struct_df, process_partition, StructType(fields))


def iter_text_slices(column: pa.Array) -> Iterator[tuple[slice, Texts]]:
    """Split a text column into size-bounded `(row_slice, texts)` pairs."""
    sizes = pc.binary_length(column.cast(pa.large_binary())).fill_null(0).to_numpy()
    return (
        (row_slice, Texts.of(column[row_slice]))
        for row_slice in iter_bounded_slices(sizes)
    )


def iter_bounded_slices(sizes: np.ndarray, limit: int = SLICE_BYTES) -> Iterator[slice]:
    """Yield consecutive slices of total size at most `limit`; a larger row gets its own slice."""
    offsets, start = lengths_to_offsets(sizes), 0
    while start < len(sizes):
        max_end = int(np.searchsorted(offsets, offsets[start] + limit, "right")) - 1
        end = min(max(max_end, start + 1), start + SLICE_ROWS)
        yield slice(start, end)
        start = end


def get_shuffle_partitions(spark: SparkSession) -> int:
    """Return the session's configured number of shuffle partitions."""
    return int(spark.conf.get("spark.sql.shuffle.partitions"))


def broadcast_model(spark: SparkSession, model: object) -> Broadcast:
    """Broadcast a model of bounded size. Its caches persist across a Python worker's tasks."""
    return spark.sparkContext.broadcast(model)


def distribute_package(spark: SparkSession) -> None:
    """Make this package importable on all executors, including those that start later."""
    if spark.sparkContext in _contexts_with_package:
        return
    root = Path(packyard.__file__).parent
    buffer = io.BytesIO()
    with zipfile.ZipFile(buffer, "w") as archive:
        for path in sorted(root.rglob("*.py")):
            archive.writestr(
                path.relative_to(root.parent).as_posix(), path.read_bytes()
            )
    folder = create_scratch_folder(spark, "library")
    Folder(spark, folder).create_bytes("packyard-tasks.zip", buffer.getvalue())
    spark.sparkContext.addPyFile(f"{folder}/packyard-tasks.zip")
    _contexts_with_package.add(spark.sparkContext)
