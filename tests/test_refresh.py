"""Tests for mart refreshes, snapshot diffs and reconciliation against the source."""

from collections import ChainMap
from datetime import datetime
from decimal import Decimal

import pytest
from pyspark.sql.functions import expr
from packyard.plans.mart import changes, queries
from packyard.plans.mart.packs import purchase_material_products
from packyard.plans.mart.scope import scoped_to
from packyard.plans.quality.reconciliation import reconcile_volumes
from packyard.sources.extracts import ParquetExtracts
from tests.support import (
    assert_same_rows,
    make_line,
    make_single_supplier_tables,
    make_pack,
    piece,
    get_sample_dir,
    make_literal_df,
    values,
)

NINE = datetime(2025, 6, 16, 9)
TEN = datetime(2025, 6, 16, 10)


@pytest.fixture
def small(spark, extracts):
    """Return a factory for extracts with one line and one pack, with optional table overrides."""

    def build(**overrides):
        defaults = {
            "contract_delivery": [make_line(1)],
            "product": [make_pack(1)],
            "product_piece": [piece(1)],
        }
        return ParquetExtracts(
            spark,
            extracts(**{**make_single_supplier_tables(), **defaults, **overrides}),
        )

    return build


def get_load_times(mart):
    return {
        name: set(values(df, "etl_loaded_at"))
        for name, df in mart.read_tables().items()
    }


def with_failing_label(src):
    label = expr("IF(id = 1, raise_error('unreadable label'), number2)")
    return ChainMap({"product": src["product"].withColumn("number2", label)}, src)


def test_scoped_sources_produce_same_rows_as_full_sources(spark, configure):
    src = ParquetExtracts(spark, get_sample_dir("sf0.01"))
    expected = (
        purchase_material_products(src)
        .filter("product_id BETWEEN 5000 AND 5200")
        .toArrow()
    )
    configure({"spark.sql.autoBroadcastJoinThreshold": "-1"})
    with scoped_to(src["product"].filter("id BETWEEN 5000 AND 5200"), src) as scoped:
        assert_same_rows(purchase_material_products(scoped).toArrow(), expected)
        assert scoped["trade_account"].count() < src["trade_account"].count()


def test_diff_snapshots_distinguishes_null_values_from_missing_rows(spark):
    columns = "order_line_id, supplier_id, is_overdue"
    old_df = make_literal_df(
        spark, columns, "1, 4, 0", "2, 4, NULL", "3, 4, NULL", "4, 4, NULL"
    )
    new_df = make_literal_df(
        spark, columns, "1, 4, 0", "2, 4, NULL", "3, 4, 1", "5, 6, NULL"
    )
    assert values(changes.diff_snapshots(old_df, new_df)) == [
        (3, 4, "changed", None, 1),
        (4, 4, "removed", None, None),
        (5, 6, "added", None, None),
    ]


def test_reconciliation_detects_each_discrepancy_type(spark, small):
    pieces = [piece(1, length) for length in (3000.2, 3000.7, 3300, 36)]
    src = small(product_piece=[*pieces, piece(1, None, None)])
    mart_df = make_literal_df(
        spark,
        "product_id, actual_length_mm, actual_volume_m3",
        *("1, NULL, NULL", "1, 3000, 2", "1, 3300, 1.001", "2, 3000, 1"),
    )
    assert values(
        reconcile_volumes(src, mart_df), "product_id", "actual_length_mm", "verdict"
    ) == [
        (1, None, "match"),
        (1, 36, "missing_in_mart"),
        (1, 3000, "match"),
        (1, 3300, "mismatch"),
        (2, 3000, "missing_in_source"),
    ]
    assert ("mismatch",) not in values(
        reconcile_volumes(src, mart_df, Decimal("0.001")), "verdict"
    )
