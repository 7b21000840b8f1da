"""Metadata files and scratch directories on the cluster's shared file system."""

import tempfile
import uuid
from collections.abc import Iterator
from contextlib import ExitStack, contextmanager
from pathlib import Path

from pyspark.sql import DataFrame, SparkSession


class Folder:
    """A directory on any Hadoop-compatible file system, intended for metadata files only."""

    def __init__(self, spark: SparkSession, path: str):
        self._jvm = spark.sparkContext._jvm
        self._to_path = self._jvm.org.apache.hadoop.fs.Path
        self._path = self._to_path(path)
        self._files = self._path.getFileSystem(
            spark.sparkContext._jsc.hadoopConfiguration()
        )

    @property
    def uri(self) -> str:
        """The fully qualified URI of the directory."""
        return self._files.makeQualified(self._path).toString()

    def names(self, pattern: str = "*") -> list[str]:
        """List the names of the entries that match a glob pattern, in ascending order."""
        return [status.getPath().getName() for status in self._matching(pattern)]

    def last_name(self, pattern: str) -> str | None:
        """Return the last matching name in sort order, without fetching the others from the JVM."""
        statuses = self._matching(pattern)
        return statuses[-1].getPath().getName() if statuses else None

    def size(self, name: str) -> int:
        """Return the size in bytes of a file, or of all files under a subdirectory."""
        return self._files.getContentSummary(self._child(name)).getLength()

    def read_text(self, name: str) -> str:
        """Read a file as UTF-8 text."""
        return self.read_bytes(name).decode()

    def read_bytes(self, name: str) -> bytes:
        """Read a file as bytes."""
        stream = self._files.open(self._child(name))
        try:
            return bytes(stream.readAllBytes())
        finally:
            stream.close()

    def create_text(self, name: str, text: str) -> None:
        """Atomically create a UTF-8 text file. See `create_bytes`."""
        self.create_bytes(name, text.encode())

    def create_bytes(self, name: str, content: bytes) -> None:
        """Atomically create a file, raising `FileExistsError` rather than overwriting one."""
        temp_path = self._child(f"draft-{uuid.uuid4().hex}")
        target_path = self._child(name)
        stream = self._files.create(temp_path, False)
        try:
            stream.write(content)
        finally:
            stream.close()
        if self._files.exists(target_path) or not self._files.rename(
            temp_path, target_path
        ):
            self._files.delete(temp_path, False)
            raise FileExistsError(target_path.toString())

    def create_temporary(self, label: str) -> str:
        """Create a subdirectory that is deleted on application exit, and return its path."""
        temp_dir = self._child(f"{label}-{uuid.uuid4().hex}")
        self._files.mkdirs(temp_dir)
        self._files.deleteOnExit(temp_dir)
        return temp_dir.toString()

    @contextmanager
    def temporary(self, label: str) -> Iterator[str]:
        """Yield the path of a new subdirectory that is deleted when the context exits."""
        temp_dir = self._child(f"{label}-{uuid.uuid4().hex}")
        self._files.mkdirs(temp_dir)
        try:
            yield temp_dir.toString()
        finally:
            self._files.delete(temp_dir, True)

    def _child(self, name: str):
        return self._to_path(self._path, name)

    def _matching(self, pattern: str):
        return self._files.globStatus(self._child(pattern)) or []


def get_shared_root(spark: SparkSession) -> str:
    """The folder that all executors can reach, as named by `spark.checkpoint.dir`.

    Only a single-machine session may leave it unset; it then gets a temporary folder.
    """
    sc = spark.sparkContext
    root = spark.conf.get("spark.checkpoint.dir", None) or sc.getCheckpointDir()
    if root:
        return root
    if not sc.master.startswith("local"):
        raise RuntimeError(
            "set spark.checkpoint.dir to a folder that all executors can reach"
        )
    local_temp_dir = Folder(spark, Path(tempfile.gettempdir()).resolve().as_uri())
    sc.setCheckpointDir(local_temp_dir.create_temporary("packyard"))
    return sc.getCheckpointDir()


def create_scratch_folder(spark: SparkSession, label: str) -> str:
    """Create an empty directory under the shared root that is deleted on application exit."""
    return Folder(spark, get_shared_root(spark)).create_temporary(label)


def materialize(rows: DataFrame, label: str) -> DataFrame:
    """Write a DataFrame to a scratch table and read it back, so it is computed only once.

    This truncates the lineage, survives executor loss and gives the optimizer accurate sizes.
    """
    return write_and_read(
        rows, f"{create_scratch_folder(rows.sparkSession, label)}/rows"
    )


@contextmanager
def held(rows: DataFrame) -> Iterator[DataFrame]:
    """Like `materialize`, but delete the files on context exit, for long-running applications."""
    spark = rows.sparkSession
    with Folder(spark, get_shared_root(spark)).temporary("held") as temp_dir:
        yield write_and_read(rows, f"{temp_dir}/rows")


class IterationCheckpoint(ExitStack):
    """A loop checkpoint that retains only the latest iteration and deletes it on exit."""

    def store(self, rows: DataFrame) -> DataFrame:
        """Materialize `rows`, then delete the previous checkpoint, which they may depend on."""
        with self.pop_all():
            return self.enter_context(held(rows))


class AppendOnlyScratchTable:
    """A scratch table that a loop appends to. All of its parts are read in a single scan."""

    def __init__(self, initial_df: DataFrame, label: str):
        self._spark = initial_df.sparkSession
        self._schema = initial_df.schema
        self._folder = create_scratch_folder(self._spark, label)
        self._parts = []
        self.add(initial_df)

    def add(self, rows: DataFrame) -> DataFrame:
        """Append rows with the table's schema and return them read back from storage."""
        self._parts.append(f"{self._folder}/{len(self._parts)}")
        return write_and_read(rows, self._parts[-1])

    def read(self) -> DataFrame:
        """Read all rows appended so far."""
        return self._spark.read.schema(self._schema).parquet(*self._parts)


def write_and_read(rows: DataFrame, path: str) -> DataFrame:
    """Write rows as Parquet to a path that must not exist yet, and read them back."""
    rows.write.parquet(path)
    return rows.sparkSession.read.schema(rows.schema).parquet(path)
