"""Tests for the amount of data that mart loads shuffle and broadcast."""

import re

import pyarrow.parquet as pq
import pytest

from packyard.operators.joins import SaltedJoin
from packyard.plans.mart import runs
from packyard.plans.mart.packs import join_pack_lineage, get_purchased_packs
from packyard.plans.mart.scope import scoped_to
from packyard.plans.mart.waybills import join_waybill
from packyard.settings import REPORT_TIME
from packyard.sources import layout
from packyard.sources.extracts import ParquetExtracts
from packyard.sources.folders import materialize
from tests.support import (
    make_line,
    make_single_supplier_tables,
    make_pack,
    piece,
    get_query_plan,
    values,
)

# Maximum columns allowed in a shuffle. The final tables have 64 and 67 columns.
WIDEST_PART = 36


@pytest.fixture
def source(extracts):
    """Create extracts with one pack that was recorded long after its arrival."""
    return extracts(
        **make_single_supplier_tables(),
        contract_delivery=[make_line(1, due="2025-06-01", meters=1)],
        purchase_waybill=[{"id": 1, "sentdate": "2025-05-20"}],
        product=[make_pack(1, purchase_waybill_id=1, wr_created="2031-01-01")],
        product_piece=[piece(1)],
    )


@pytest.fixture
def widest_shuffles(monkeypatch):
    """Record the column count of the widest shuffle in the plan of each written table."""
    original_layout = layout.clustered_layout
    widths = []

    def record_shuffle_width(*args):
        df = original_layout(*args)
        explain = df.sparkSession.sparkContext._jvm.PythonSQLUtils.explainString
        plan = explain(df._jdf.queryExecution(), "formatted")
        widths.append(max(map(int, re.findall(r"\) Exchange\nInput \[(\d+)\]", plan))))
        return df

    monkeypatch.setattr(layout, "clustered_layout", record_shuffle_width)
    return widths


def test_publish_does_not_shuffle_full_width_rows(spark, source, widest_shuffles):
    months_df = runs.mart_catalog_publish(spark, source, clocks=[REPORT_TIME])
    assert len(widest_shuffles) == 2 and max(widest_shuffles) <= WIDEST_PART
    packs_df = months_df.filter("object_name = 'purchase_material_products'")
    assert values(packs_df.selectExpr("string(data_month)", "row_count")) == [
        ("2025-05-01", 1)
    ]


@pytest.mark.parametrize("table", ["orders", "products"])
def test_single_table_refresh_does_not_shuffle_full_width_rows(
    spark, source, widest_shuffles, table
):
    states_df = runs.refresh_one_table(spark, source, runs=[(table, REPORT_TIME)])
    assert len(widest_shuffles) == 1 and max(widest_shuffles) <= WIDEST_PART
    assert values(states_df, "row_count") == [(1,)]


@pytest.mark.parametrize("size, is_broadcast", [(1000, True), (150_000, False)])
def test_waybills_are_broadcast_only_for_small_batches(
    spark, source, size, is_broadcast
):
    src = ParquetExtracts(spark, source)

    def replicate_rows(table, *id_columns):
        ids_df = spark.range(size).selectExpr(*(f"id AS {name}" for name in id_columns))
        return materialize(ids_df.crossJoin(src[table].drop(*id_columns)), table)

    batch_df = replicate_rows("product", "id", "purchase_waybill_id")
    with scoped_to(
        batch_df, {"purchase_waybill": replicate_rows("purchase_waybill", "id")}
    ) as scoped:
        joined_df = join_waybill(get_purchased_packs(scoped), scoped)
        assert ("BroadcastExchange" in get_query_plan(joined_df)) == is_broadcast
        assert joined_df.filter("waybill_id = product_id").count() == size


def test_filter_layout_does_not_shuffle_full_width_rows(spark, source, widest_shuffles):
    sizes_df = runs.mart_filter_layout(spark, source)
    assert len(widest_shuffles) == 2 and max(widest_shuffles) <= WIDEST_PART
    assert values(sizes_df, "row_count") == [(1,)] * 7


def test_salted_join_detects_hot_key_without_shuffling_all_keys(spark):
    children_df = spark.range(0, 60_000, 1, 4).selectExpr(
        "IF(id % 60 = 0, 0, id) AS parent"
    )
    salted_df = SaltedJoin(children_df, "parent").repeat(spark.range(2).toDF("parent"))
    assert values(salted_df) == [*((0, salt) for salt in range(10)), (1, 0)]
    shuffle_row_counts = re.findall(
        r"ShuffleQueryStage .*rowCount=([\d.E+]+)",
        get_query_plan(salted_df, "formatted"),
    )
    assert 0 < sum(map(float, shuffle_row_counts)) < 6000


def test_key_only_lineage_join_matches_default_join(spark, extracts):
    source_dir = extracts(
        **make_single_supplier_tables(),
        contract_delivery=[
            make_line(1),
            make_line(2),
            make_line(2),
            make_line(3, contract_goods_id=9),
            make_line(4),
        ],
        product=[
            make_pack(n, purchase_contract_row_id=line_id)
            for n, line_id in enumerate([1, 2, 3, 8, None])
        ],
    )
    src = ParquetExtracts(spark, source_dir)
    keys_df = src["product"].selectExpr("id AS product_id", "purchase_contract_row_id")
    lineage_df = join_pack_lineage(keys_df, src, bare_links=True)
    assert values(lineage_df) == values(join_pack_lineage(keys_df, src))
    assert values(lineage_df, "product_id", "order_line_id", "supplier_id") == [
        (0, 1, 4),
        (1, 2, 4),
        (1, 2, 4),
        (2, 3, None),
        (3, None, None),
        (4, None, None),
    ]


@pytest.mark.parametrize("placed", [False, True])
def test_dictionary_encoding_is_disabled_only_for_prepartitioned_rows(
    spark, tmp_path, placed
):
    df = spark.range(0, 1000, 1, 1).selectExpr("id DIV 10 AS key")
    layout.Layout(sort_by=["key"]).write(df, f"{tmp_path}/t", placed=placed)
    (file,) = (tmp_path / "t").glob("*.parquet")
    assert pq.read_metadata(file).row_group(0).column(0).has_dictionary_page != placed
