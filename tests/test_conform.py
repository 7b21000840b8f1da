"""Tests for conforming extracts to their declared schemas."""

from datetime import datetime
from decimal import Decimal

import pytest
from pyspark.errors import PySparkException

from packyard.sources.conform import SchemaMismatch, conform_schema
from packyard.sources.extracts import ParquetExtracts
from packyard.sources.schemas import EXTRACT_SCHEMAS
from tests.support import assert_same_rows, get_sample_dir, make_literal_df, values


def test_declared_schemas_match_sample_extracts(spark):
    conformed_extracts = ParquetExtracts(spark, get_sample_dir("sf0.001"))
    raw_extracts = ParquetExtracts(
        spark, get_sample_dir("sf0.001"), as_found=EXTRACT_SCHEMAS
    )
    assert all(
        conformed_extracts[table].dtypes == raw_extracts[table].dtypes
        for table in conformed_extracts
    )


def test_string_columns_round_trip_regardless_of_column_order_and_case(
    spark, messy_dir
):
    lines_df = ParquetExtracts(spark, messy_dir)["contract_delivery"]
    string_df = lines_df.selectExpr(
        *(f"string({c}) AS {c.upper()}" for c in reversed(lines_df.columns))
    )
    assert_same_rows(
        conform_schema(string_df, lines_df.schema).toArrow(), lines_df.toArrow()
    )


def test_output_types_do_not_depend_on_values(spark):
    schema = "done boolean, m3 decimal(4,1), due timestamp_ntz"
    conformed_df = conform_schema(
        make_literal_df(spark, "Done, M3, Due, extra", "'1', '2.500', NULL, 0"), schema
    )
    assert conformed_df.dtypes == [
        ("done", "boolean"),
        ("m3", "decimal(4,1)"),
        ("due", "timestamp_ntz"),
    ]
    assert values(conformed_df) == [(True, Decimal("2.5"), None)]


def test_allows_lossless_casts_and_optionally_keeps_extra_columns(spark):
    input_df = make_literal_df(
        spark, "Extra, m3, done, due", "'x', 1.235D, 1, DATE '2025-06-16'"
    )
    conformed_df = conform_schema(
        input_df, "m3 decimal(12,3), done boolean, due timestamp_ntz", True
    )
    assert values(conformed_df) == [
        (Decimal("1.235"), True, datetime(2025, 6, 16), "x")
    ]


@pytest.mark.parametrize(
    ("value", "data_type"),
    [
        ("'ten'", "bigint"),
        ("''", "bigint"),
        ("'1.5'", "bigint"),
        ("1.5", "bigint"),
        ("3000000000", "int"),
        ("'1.25'", "decimal(4,1)"),
        ("1.25", "decimal(4,1)"),
        ("'12345'", "decimal(4,1)"),
        ("'1e-5'", "decimal(12,3)"),
        ("1.23456D", "decimal(12,3)"),
        ("'2'", "boolean"),
        ("7", "boolean"),
        ("'2025-06-16 12:00:00+05:00'", "timestamp_ntz"),
        ("'2025-06-16 12:00:00.1234567'", "timestamp_ntz"),
        ("'2025-06-16 12:00:00'", "date"),
        ("'2025-02-30'", "timestamp_ntz"),
    ],
)
def test_invalid_or_lossy_cast_fails_with_ansi_disabled(
    spark, configure, value, data_type
):
    configure({"spark.sql.ansi.enabled": "false"})
    with pytest.raises(
        PySparkException, match="Column amount has a value that does not fit"
    ):
        conform_schema(
            make_literal_df(spark, "amount", value), f"amount {data_type}"
        ).collect()


def test_missing_and_ambiguous_columns_fail_fast(spark):
    with pytest.raises(SchemaMismatch, match="lacks the columns: due"):
        conform_schema(make_literal_df(spark, "id", "1"), "id bigint, due date")
    with pytest.raises(SchemaMismatch, match="more than once"):
        conform_schema(make_literal_df(spark, "id, ID", "1, 2"), "id bigint")
