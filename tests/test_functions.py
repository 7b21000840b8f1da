"""Tests for column expressions against manually calculated values."""

from datetime import date, datetime
from decimal import Decimal

import pytest

from packyard.functions import aggregates, dates, text
from packyard.functions.values import (
    convert_type,
    first_non_null,
    round_measure,
    safe_percent,
)
from tests.support import make_literal_df, values

URL = "https://stock.example/?all=1"


def link(height, width, length):
    return text.stock_url(URL, height, width, length)


@pytest.mark.parametrize(
    ("function", "arguments", "expected"),
    [
        (text.contract_number, ["'K-'", "7"], "K-7"),
        (text.contract_number, ["string(NULL)", "7"], "7"),
        (text.contract_number, ["'K-'", "int(NULL)"], None),
        (text.waybill_number, ["'W'", "7", "'/B'"], "W7/B"),
        (text.waybill_number, ["string(NULL)", "int(NULL)", "string(NULL)"], ""),
        (text.clean_comment, ["' wet '"], "wet"),
        (text.clean_comment, ["'   '"], None),
        (text.clean_comment, ["' \\twet\u00a0'"], "\twet\u00a0"),
        (text.ascii_upper, ["'cmr-õß1'"], "CMR-õß1"),
        (lambda c: text.contains_any(c, ["töö"]), ["'Lisatud TÖÖSSE'"], True),
        (lambda c: text.contains_any(c, ["töö", "%"]), ["'too'"], False),
        (
            link,
            ["22.5", "100.49", "3600"],
            f"{URL}&wt_f_height_purchase=%2223%22&wt_f_width_purchase=%22100%22"
            "&wt_f_length=3600&wt_f_comment=-&",
        ),
        (link, ["22.5", "100", "int(NULL)"], None),
        (first_non_null, ["string(NULL)", "''", "'x'"], ""),
        (safe_percent, ["49", "400"], Decimal("12.3")),
        (safe_percent, ["-49", "400"], Decimal("-12.3")),
        (safe_percent, ["1", "0"], None),
        (lambda c: round_measure(c, 2), ["1.005"], Decimal("1.01")),
        (lambda c: convert_type(c, "bigint"), ["-3600.7"], -3600),
        (
            dates.days_between,
            ["TIMESTAMP_NTZ '2024-03-01 23:59'", "DATE '2024-03-02'"],
            1,
        ),
        (dates.week_start, ["TIMESTAMP_NTZ '2025-06-15 23:59'"], date(2025, 6, 9)),
        (dates.month_start, ["TIMESTAMP_NTZ '2024-03-31 03:30'"], date(2024, 3, 1)),
    ],
)
def test_scalar_functions(spark, function, arguments, expected):
    columns = [f"c{index}" for index in range(len(arguments))]
    df = spark.range(1).selectExpr(
        *(f"{value} {name}" for value, name in zip(arguments, columns))
    )
    assert df.select(function(*columns)).first()[0] == expected


def test_timestamp_ntz_literal_preserves_time_in_dst_gap(spark):
    dst_gap_timestamp = dates.timestamp_ntz_literal(datetime(2024, 3, 31, 3, 30))
    assert (
        spark.range(1).select(dst_gap_timestamp.cast("string")).first()[0]
        == "2024-03-31 03:30:00"
    )


def test_merge_comments_deduplicates_sorts_and_returns_null_when_empty(spark):
    comments_df = make_literal_df(
        spark,
        "id, note",
        "1, 'b'",
        "1, 'a'",
        "1, 'b'",
        "1, ''",
        "1, NULL",
        "2, ''",
        "2, NULL",
    )
    merged_df = comments_df.groupBy("id").agg(aggregates.merge_comments("note"))
    assert values(merged_df) == [(1, "a | b"), (2, None)]
