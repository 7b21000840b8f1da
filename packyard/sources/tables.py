"""Versioned Parquet tables with atomic commits and snapshot isolation.

Overwriting a Parquet directory deletes it first. Here every write goes to a new directory under
`data/` and is committed by a small metadata file under `versions/`. A failed or interrupted load
leaves an orphaned directory that readers and later loads ignore.
A table supports one writer at a time.

A snapshot is a full load plus the deltas written since. A delta stores only its new rows and the
keys they replace, so its write cost scales with its size. Deltas are merged on read until `compact`
rewrites the table. Compaction is automatic once they outgrow the load, so streams run unattended.
"""

import json
import uuid
from collections.abc import Callable, Sequence
from dataclasses import asdict, dataclass, replace
from datetime import datetime

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, lit
from pyspark.sql.types import DateType, StructType

from packyard.operators.joins import null_safe_join
from packyard.operators.keys import require_unique_keys
from packyard.sources.conform import Schema, as_struct, select_schema_columns
from packyard.sources.folders import Folder
from packyard.sources.layout import MONTH_PARTITION_COLUMN, Layout

# Every `WEIGH_EVERY` deltas, their total size is compared with the full load's. `MAX_CHANGES`
# forces compaction regardless of size, bounding the version file and the directories readers list.
WEIGH_EVERY = 32
MAX_CHANGES = 1024


class TableNotFound(LookupError):
    """Raised when no snapshot has been published at a path."""

    def __init__(self, path: str):
        super().__init__(f"nothing has been loaded into {path}")


@dataclass(frozen=True)
class Snapshot:
    """One version of a table: its schema and its data directories, relative to `data/`.

    `load` is None for a table created empty. `changes` lists the deltas, which merge on `keys`.
    """

    version: int
    schema: StructType
    layout: Layout
    load: str | None = None
    changes: tuple[str, ...] = ()
    keys: tuple[str, ...] = ()
    batch_id: int | None = None

    def holds_batch(self, batch_id: int | None) -> bool:
        """Return whether this snapshot includes the micro-batch, assuming increasing batch ids."""
        return None not in (batch_id, self.batch_id) and batch_id <= self.batch_id

    def to_json(self) -> str:
        """Serialize this snapshot for its version file."""
        return json.dumps({**asdict(self), "schema": self.schema.jsonValue()})

    @classmethod
    def from_json(cls, text: str) -> "Snapshot":
        """Deserialize a snapshot from the contents of a version file."""
        fields = json.loads(text)
        return cls(
            version=fields["version"],
            schema=StructType.fromJson(fields["schema"]),
            layout=Layout(**fields["layout"]),
            load=fields["load"],
            changes=tuple(fields["changes"]),
            keys=tuple(fields["keys"]),
            batch_id=fields["batch_id"],
        )


class StoredTable:
    """A versioned table at a path. `layout` applies to loads; readers need only the path."""

    def __init__(self, spark: SparkSession, path: str, layout: Layout = Layout()):
        self.spark = spark
        self.path = str(path).rstrip("/")
        self.layout = layout
        self._versions = Folder(spark, f"{self.path}/versions")

    def current(self) -> Snapshot | None:
        """Return the latest published snapshot, or None if there is none."""
        version_file = self._versions.last_name("*.json")
        return (
            Snapshot.from_json(self._versions.read_text(version_file))
            if version_file
            else None
        )

    def exists(self) -> bool:
        """Return whether any snapshot has been published."""
        return self._versions.last_name("*.json") is not None

    def read(self, snapshot: Snapshot | None = None) -> DataFrame:
        """Read a snapshot, by default the current one. Later writes do not affect the result."""
        snapshot = snapshot or self._published()
        return self._rows(snapshot).to(snapshot.schema)

    def read_by_month(self, month_column: str = MONTH_PARTITION_COLUMN) -> DataFrame:
        """Read the table with the month's start date as `month_column`, for partition pruning."""
        snapshot = self._published()
        if not snapshot.layout.dated_by:
            raise ValueError("this table is not laid out by date")
        return self._rows(snapshot).select(
            *snapshot.schema.names, col(MONTH_PARTITION_COLUMN).alias(month_column)
        )

    def read_between(self, start: datetime, end: datetime) -> DataFrame:
        """Read the current rows dated in `[start, end)`, pruning other month partitions."""
        return (
            self.read_by_month()
            .filter(self._published().layout.between(start, end))
            .drop(MONTH_PARTITION_COLUMN)
        )

    def stage(
        self, rows: DataFrame, batch_id: int | None = None, placed: bool = False
    ) -> Snapshot:
        """Write a full snapshot, using the schema of `rows`, without publishing it.

        Set `placed` to skip the layout's shuffle if the rows are already clustered by partition.
        """
        current = self.current()
        dir_name = uuid.uuid4().hex
        self.layout.write(rows, self.data_path(dir_name), placed=placed)
        version = current.version + 1 if current else 1
        return Snapshot(
            version, rows.schema.toNullable(), self.layout, dir_name, batch_id=batch_id
        )

    def publish(self, snapshot: Snapshot) -> None:
        """Commit a staged snapshot. Raises `FileExistsError` if its version is already taken."""
        self._versions.create_text(f"{snapshot.version:012d}.json", snapshot.to_json())

    def overwrite(
        self, rows: DataFrame, batch_id: int | None = None, placed: bool = False
    ) -> None:
        """Replace the whole table, unless the micro-batch `batch_id` is already committed."""
        current = self.current()
        if not (current and current.holds_batch(batch_id)):
            self.publish(self.stage(rows, batch_id, placed))

    def create_if_missing(self, schema: Schema) -> None:
        """Create an empty table if none exists."""
        if not self.exists():
            self.publish(Snapshot(1, as_struct(schema).toNullable(), self.layout))

    def append(self, rows: DataFrame, batch_id: int | None = None) -> None:
        """Append rows. `batch_id` makes the write idempotent, as in `overwrite`."""
        current = self._published()
        if not current.holds_batch(batch_id):
            self._publish_change(current, rows, None, batch_id)

    def merge(
        self,
        keys: DataFrame,
        merge_fn: Callable[[DataFrame], DataFrame],
        batch_id: int | None = None,
    ) -> None:
        """Replace the stored rows that match `keys` with the result of `merge_fn` on those rows.

        This covers inserts, updates and deletes. Only the keys and the new rows are written, and
        the table is scanned only if `merge_fn` uses its input. `batch_id` works as in `overwrite`.
        """
        if self._published().holds_batch(batch_id):
            return
        if self._published().keys not in ((), tuple(keys.columns)):
            self.compact()
        current, keys = self._published(), keys.distinct()
        merged_df = merge_fn(
            null_safe_join(self.read(current), keys, keys.columns, "left_semi")
        )
        self._publish_change(current, merged_df, keys, batch_id)

    def upsert(
        self, rows: DataFrame, keys: Sequence[str], batch_id: int | None = None
    ) -> None:
        """Insert rows, replacing any existing rows with the same keys."""
        self.merge(rows.select(*keys), lambda _existing_df: rows, batch_id)

    def compact(self) -> None:
        """Rewrite the table and its deltas as a new full load to speed up reads."""
        current = self._published()
        dir_name = uuid.uuid4().hex
        current.layout.write(self.read(current), self.data_path(dir_name), stored=True)
        self.publish(
            replace(
                current, version=current.version + 1, load=dir_name, changes=(), keys=()
            )
        )

    def data_path(self, dir_name: str) -> str:
        """Return the path of a full load or delta directory."""
        return f"{self.path}/data/{dir_name}"

    def unused_folders(self, keep_versions: int = 2) -> list[str]:
        """List the data directories that no recent version references, for a retention job.

        The table itself never deletes them, as a reader may still be scanning an old version.
        Call this only while no load is running: a directory being staged is also unreferenced.
        """
        if keep_versions < 1:
            raise ValueError("the current version must be kept")
        version_files = self._versions.names("*.json")[-keep_versions:]
        snapshots = [
            Snapshot.from_json(self._versions.read_text(name)) for name in version_files
        ]
        referenced_dirs = {
            name
            for snapshot in snapshots
            for name in (snapshot.load, *snapshot.changes)
        }
        all_dirs = Folder(self.spark, f"{self.path}/data").names()
        return [
            self.data_path(name) for name in all_dirs if name not in referenced_dirs
        ]

    def _published(self) -> Snapshot:
        snapshot = self.current()
        if snapshot is None:
            raise TableNotFound(self.path)
        return snapshot

    def _publish_change(
        self,
        current: Snapshot,
        rows: DataFrame,
        replaced_keys: DataFrame | None,
        batch_id: int | None,
    ) -> None:
        version = current.version + 1
        dir_name = uuid.uuid4().hex
        version_col = lit(version).cast("long")
        delta_df = current.layout.with_month(
            select_schema_columns(rows, current.schema)
        )
        delta_df = delta_df.withColumn("_added_in", version_col)
        if replaced_keys is not None:
            tombstones_df = select_schema_columns(
                replaced_keys,
                StructType([current.schema[n] for n in replaced_keys.columns]),
            )
            delta_df = delta_df.unionByName(
                tombstones_df.withColumn("_replaced_in", version_col), True
            )
        delta_df.hint("rebalance").write.parquet(self.data_path(dir_name))
        self.publish(
            replace(
                current,
                version=version,
                changes=(*current.changes, dir_name),
                keys=(
                    current.keys
                    if replaced_keys is None
                    else tuple(replaced_keys.columns)
                ),
                batch_id=current.batch_id if batch_id is None else batch_id,
            )
        )
        if (len(current.changes) + 1) % WEIGH_EVERY == 0 and self._is_overgrown():
            self.compact()

    def _is_overgrown(self) -> bool:
        current = self._published()
        data_dir = Folder(self.spark, f"{self.path}/data")
        if current.load is None or len(current.changes) >= MAX_CHANGES:
            return True
        return sum(map(data_dir.size, current.changes)) >= data_dir.size(current.load)

    def _rows(self, snapshot: Snapshot) -> DataFrame:
        """Read a snapshot with its month column, if any, in one plan for any number of deltas."""
        schema = StructType(list(snapshot.schema))
        if snapshot.layout.dated_by:
            schema.add(MONTH_PARTITION_COLUMN, DateType())
        if snapshot.load:
            base_df = self.spark.read.schema(schema).parquet(
                self.data_path(snapshot.load)
            )
        else:
            base_df = self.spark.createDataFrame([], schema).limit(0)
        if not snapshot.changes:
            return base_df

        delta_schema = (
            StructType(list(schema))
            .add("_added_in", "long")
            .add("_replaced_in", "long")
        )
        deltas_df = self.spark.read.schema(delta_schema).parquet(
            *map(self.data_path, snapshot.changes)
        )
        added_df = deltas_df.filter("_added_in IS NOT NULL").drop("_replaced_in")
        combined_df = base_df.withColumn("_added_in", lit(0)).unionByName(added_df)
        if not snapshot.keys:
            return combined_df
        tombstones_by_key = deltas_df.filter("_replaced_in IS NOT NULL").groupBy(
            *snapshot.keys
        )
        latest_tombstones_df = tombstones_by_key.agg(
            F.max("_replaced_in").alias("_replaced_in")
        )
        return null_safe_join(
            combined_df, latest_tombstones_df, snapshot.keys, "left"
        ).filter("_replaced_in IS NULL OR _added_in >= _replaced_in")


def full_refresh_sink(
    rows: DataFrame, table: StoredTable, keys: Sequence[str], placed: bool = False
) -> int:
    """Overwrite a table after validating key uniqueness, and return the row count.

    Validation runs on the staged files, so the rows are computed once and the check covers
    exactly what is published. On `KeyViolation` the previous snapshot remains current.
    """
    snapshot = table.stage(rows, placed=placed)
    row_count = require_unique_keys(table.read(snapshot), keys)
    table.publish(snapshot)
    return row_count
