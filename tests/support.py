"""Test helpers for building small extracts and comparing results against reference SQL."""

import io
import math
import os
from collections.abc import Mapping, Sequence
from contextlib import redirect_stdout
from datetime import datetime
from decimal import Decimal
from functools import cache
from pathlib import Path

import duckdb
import pyarrow as pa
import pyarrow.parquet as pq
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.pandas.types import to_arrow_schema

from packyard.sources.conform import as_struct
from packyard.sources.extracts import get_extract_path
from packyard.sources.schemas import EXTRACT_SCHEMAS

Rows = Sequence[Mapping[str, object]]


def get_sample_dir(name: str) -> str:
    """Return the directory of a sample dataset, such as "sf0.01"."""
    return str(Path(os.environ["TEST_DATA_DIR"]) / name)


@cache
def arrow_schema(table: str) -> pa.Schema:
    """Return an extract's declared schema as an Arrow schema. Requires an active SparkSession."""
    return to_arrow_schema(as_struct(EXTRACT_SCHEMAS[table]))


def write_rows(table: str, rows: Rows, path: Path | str) -> None:
    """Write rows to a single Parquet file.

    Omitted columns are null. Timestamps may be given as ISO strings and decimals as numbers.
    """
    schema = arrow_schema(table)

    def coerce_value(name: str, value: object) -> object:
        data_type = schema.field(name).type
        if value is not None and pa.types.is_decimal(data_type):
            return Decimal(str(value))
        if isinstance(value, str) and pa.types.is_timestamp(data_type):
            return datetime.fromisoformat(value)
        return value

    coerced_rows = [
        {name: coerce_value(name, value) for name, value in row.items()} for row in rows
    ]
    Path(path).parent.mkdir(parents=True, exist_ok=True)
    pq.write_table(pa.Table.from_pylist(coerced_rows, schema), path)


def write_extracts(output_dir: Path | str, **tables: Rows) -> str:
    """Write all extracts to a directory and return its path. Omitted tables are written empty."""
    assert set(tables) <= set(EXTRACT_SCHEMAS)
    for table in EXTRACT_SCHEMAS:
        write_rows(table, tables.get(table, []), get_extract_path(output_dir, table))
    return str(output_dir)


def make_single_supplier_tables() -> dict[str, Rows]:
    """Build the minimal parent rows for a mart line: supplier 4, contract 1 and goods row 1."""
    return {
        "trade_account": [{"id": 1, "name": "Own yard"}, {"id": 4, "name": "Saw Oy"}],
        "trade_contract": [
            {
                "id": 1,
                "number_prefix": "K-",
                "number": 7,
                "account_id_supplier": 4,
                "account_id": 1,
            }
        ],
        "contract_goods": [
            {"id": 1, "contract_id": 1, "species_id": 1, "height": 22.5, "width": 100}
        ],
    }


def make_line(line_id: int, **overrides: object) -> dict[str, object]:
    """Build a `contract_delivery` row, by default an unarchived purchase line on goods row 1."""
    defaults = {
        "contract_goods_id": 1,
        "contract_id": 1,
        "purchase": True,
        "archived": False,
    }
    return {"id": line_id, **defaults, **overrides}


def make_pack(pack_id: int, **overrides: object) -> dict[str, object]:
    """Build a `product` row, by default a pack purchased on line 1."""
    return {"id": pack_id, "purchase_contract_row_id": 1, **overrides}


def piece(
    pack_id: int, length: float | None = 3000, m3: float | None = 1
) -> dict[str, object]:
    """Build a `product_piece` row with the given length and purchase volume."""
    return {"product_id": pack_id, "length": length, "volume_purchase": m3}


def make_literal_df(spark: SparkSession, columns: str, *rows: str) -> DataFrame:
    """Build a DataFrame from SQL literals, e.g. `make_literal_df(spark, "id, name", "1, 'a'")`."""
    return spark.sql(
        f"FROM VALUES {', '.join(f'({row})' for row in rows)} t({columns}) SELECT *"
    )


def run_sql(statement: str, source_dir: str) -> pa.Table:
    """Run a DuckDB statement against a directory of extracts."""
    with duckdb.connect() as connection:
        for table in EXTRACT_SCHEMAS:
            path = Path(get_extract_path(source_dir, table))
            file_pattern = path / "*.parquet" if path.is_dir() else path
            connection.read_parquet(str(file_pattern)).create_view(table)
        return connection.sql(statement).to_arrow_table()


def values(df: DataFrame, *columns: str) -> list[tuple]:
    """Collect the given columns (default: all) of a small DataFrame as sorted tuples, nulls first."""
    selected_df = df.select(*columns) if columns else df
    return sorted(map(tuple, selected_df.collect()), key=_sort_key)


def get_query_plan(df: DataFrame, mode: str = "simple") -> str:
    """Return the output of `DataFrame.explain` as a string."""
    with redirect_stdout(io.StringIO()) as buffer:
        df.explain(mode=mode)
    return buffer.getvalue()


def assert_same_rows(actual: pa.Table, expected: pa.Table) -> None:
    """Assert equal columns, types and rows, ignoring row order and comparing floats approximately."""
    schemas = [
        [(field.name, field.type) for field in table.schema]
        for table in (actual, expected)
    ]
    assert schemas[0] == schemas[1], set(schemas[0]) ^ set(schemas[1]) or "column order"
    assert actual.num_rows == expected.num_rows, (actual.num_rows, expected.num_rows)
    for actual_row, expected_row in zip(_sorted_rows(actual), _sorted_rows(expected)):
        mismatches = {
            name: pair
            for name, *pair in zip(actual.column_names, actual_row, expected_row)
            if not _values_match(*pair)
        }
        assert not mismatches, f"{mismatches} in {actual_row}"


def _sorted_rows(table: pa.Table) -> list[tuple]:
    return sorted(zip(*(column.to_pylist() for column in table.columns)), key=_sort_key)


def _sort_key(row: tuple) -> list[tuple]:
    return [(v is not None, round(v, 6) if isinstance(v, float) else v) for v in row]


def _values_match(actual: object, expected: object) -> bool:
    if isinstance(actual, float) and isinstance(expected, float):
        return math.isclose(actual, expected, rel_tol=1e-11, abs_tol=1e-11)
    return actual == expected
