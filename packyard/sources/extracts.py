"""The order system's tables as a mapping from table name to DataFrame."""

from collections.abc import Collection, Iterator, Mapping

from pyspark.sql import DataFrame, SparkSession

from packyard.sources.schemas import EXTRACT_SCHEMAS

# The input type of every plan. A plain dict of catalog tables also works.
Extracts = Mapping[str, DataFrame]


def get_extract_path(base_path: str, table: str) -> str:
    """Return the path of a table's extract, which may be a single file or a directory."""
    return f"{str(base_path).rstrip('/')}/{table}.parquet"


class ParquetExtracts(Extracts):
    """A directory with one `<table>.parquet` per table, each opened lazily on first access.

    Tables are read with their declared schemas. Those listed in `as_found` use the schema inferred
    from the files instead, for jobs that also need undeclared columns.
    """

    def __init__(
        self, spark: SparkSession, base_path: str, as_found: Collection[str] = ()
    ):
        self._spark = spark
        self._folder = base_path
        self._as_found = as_found
        self._opened: dict[str, DataFrame] = {}

    def __getitem__(self, table: str) -> DataFrame:
        if table not in self._opened:
            reader = self._spark.read
            if table not in self._as_found:
                reader = reader.schema(EXTRACT_SCHEMAS[table])
            self._opened[table] = reader.parquet(get_extract_path(self._folder, table))
        return self._opened[table]

    def __iter__(self) -> Iterator[str]:
        return iter(EXTRACT_SCHEMAS)

    def __len__(self) -> int:
        return len(EXTRACT_SCHEMAS)
