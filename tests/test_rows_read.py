"""Tests for how many times a load scans its input."""

from collections import ChainMap

import pytest
from pyspark.sql.functions import udf

from packyard.operators.joins import SaltedJoin
from packyard.plans.mart import scope
from packyard.plans.mart.packs import purchase_material_products
from packyard.plans.mart.store import PACKS, Mart
from packyard.sources.extracts import ParquetExtracts
from packyard.streaming.packs import load_pack_table, pack_arrivals
from tests.support import (
    make_line,
    make_single_supplier_tables,
    make_pack,
    piece,
    get_query_plan,
    make_literal_df,
    values,
)
from tests.test_streams import StreamHarness


def with_row_counter(src, table_name):
    """Return `src` wrapped to count the rows read from one table, along with the accumulator."""
    rows_read = src[table_name].sparkSession.sparkContext.accumulator(0)
    count_row_udf = udf(
        lambda: rows_read.add(1) or True, "boolean"
    ).asNondeterministic()
    return (
        ChainMap({table_name: src[table_name].filter(count_row_udf())}, src),
        rows_read,
    )


def test_route_uses_first_key_that_is_neither_null_nor_skewed(spark):
    skewed_df = spark.range(1000, 2000).selectExpr("id", "1L AS line", "2L AS waybill")
    null_keys_df = spark.range(2000, 3000).selectExpr("id", "NULL", "NULL")
    edge_cases = [
        "10, 2, 1",
        "10, 2, 1",
        "11, 1, 1",
        "12, NULL, 7",
        "13, NULL, 2",
        "NULL, NULL, NULL",
    ]
    df = skewed_df.union(null_keys_df).union(
        make_literal_df(spark, "id, line, waybill", *edge_cases)
    )
    routed_df = SaltedJoin(df, "line", "waybill").route(df, "id")
    assert routed_df.columns == [*df.columns, "route"]
    assert values(routed_df, "id", "route") == [
        *[(None, None), (10, 2), (10, 2), (11, 1), (12, 7), (13, 13)],
        *((n, n) for n in range(1000, 3000)),
    ]


@pytest.mark.parametrize("size", [0, 900])
def test_salted_join_matches_plain_join_on_null_and_duplicate_keys(spark, size):
    key_expr = "CASE id % 3 WHEN 0 THEN 0 WHEN 1 THEN id END AS key"
    child_df = spark.range(size).selectExpr("id", key_expr)
    parent_df = make_literal_df(spark, "key", "0L", "0L", "1L", "1L", "2L", "NULL")
    salted_join = SaltedJoin(child_df, "key")
    joined_df = salted_join.deal(child_df).join(
        salted_join.repeat(parent_df), salted_join.keys
    )
    assert values(joined_df, "key", "id") == values(child_df.join(parent_df, "key"))


@pytest.mark.parametrize("max_broadcast_ids", [0, scope.MAX_BROADCAST_IDS])
def test_batch_scans_pieces_once_and_filters_to_purchased_packs(
    spark, extracts, tmp_path, monkeypatch, max_broadcast_ids
):
    monkeypatch.setattr(scope, "MAX_BROADCAST_IDS", max_broadcast_ids)
    pieces = [piece(1), piece(1), piece(2, None, None), piece(3), piece(9), piece(None)]
    source_dir = extracts(
        **make_single_supplier_tables(),
        contract_delivery=[make_line(1)],
        product_piece=pieces,
    )
    src, rows_read = with_row_counter(
        ParquetExtracts(spark, source_dir), "product_piece"
    )
    scoped_product_ids = []

    def build(scoped_src):
        if scoped_src is not src:
            scoped_product_ids.extend(values(scoped_src["product_piece"], "product_id"))
        return pack_arrivals(scoped_src)

    def start_stream(products_df, target):
        return load_pack_table(products_df, lambda: src, target, build)

    harness = StreamHarness(spark, tmp_path, start_stream, "product")
    in_house_packs = [make_pack(n, purchase_contract_row_id=None) for n in (1, 3)]
    harness.deliver(
        [make_pack(1), make_pack(2), make_pack(4), make_pack(None), *in_house_packs]
    )
    assert [row[:4] for row in harness.stored()] == [
        *[(1, 3000, 1, 4)] * 2,
        (2, None, None, 4),
    ]
    assert (rows_read.value, scoped_product_ids) == (len(pieces), [(1,), (1,), (2,)])


def test_batch_without_purchased_packs_still_retries_pending_packs(
    spark, extracts, tmp_path
):
    sources_by_batch = [
        ParquetExtracts(spark, extracts(product_piece=rows))
        for rows in ([], [piece(1)])
    ]

    def start_stream(products_df, target):
        return load_pack_table(
            products_df, lambda: sources_by_batch[harness.deliveries - 1], target
        )

    harness = StreamHarness(spark, tmp_path, start_stream, "product")
    harness.deliver([make_pack(1)])
    assert harness.stored() == []
    harness.deliver([make_pack(2, purchase_contract_row_id=None)])
    assert harness.stored() == [(1, 3000, 1, None, None, None, "vaba")]


def test_batch_does_not_broadcast_materialized_pieces(spark, extracts):
    src = ParquetExtracts(
        spark, extracts(product=[make_pack(1)], product_piece=[piece(1)])
    )
    with scope.scoped_to(
        src["product"], src, read_once=["product_piece"]
    ) as scoped_src:
        arrivals_df = pack_arrivals(scoped_src)
        assert len(arrivals_df.collect()) == 1
        assert (
            "SortMergeJoin [product_id"
            in get_query_plan(arrivals_df).split("== Initial Plan ==")[0]
        )


def test_supplier_performance_catalog_view_uses_single_scan(spark, extracts, tmp_path):
    early_waybill = {"purchase_waybill_id": 1}
    late_waybill = {"purchase_waybill_id": 2}
    source_dir = extracts(
        **make_single_supplier_tables(),
        contract_delivery=[
            make_line(n, due="2025-06-04", contract_goods_id=n) for n in (1, 2)
        ],
        purchase_waybill=[
            {"id": 1, "sentdate": "2025-06-01"},
            {"id": 2, "sentdate": "2025-06-10"},
        ],
        product=[
            *(make_pack(n, **early_waybill) for n in (1, 1, 2)),
            *(make_pack(n, **late_waybill) for n in (3, 4)),
            make_pack(5, purchase_contract_row_id=2, **late_waybill),
            make_pack(6),
        ],
        product_piece=[*map(piece, range(1, 7)), piece(3, 3300), piece(4, None)],
    )
    mart = Mart(spark, tmp_path / "mart", database="one_scan")
    mart.table(PACKS).overwrite(
        purchase_material_products(ParquetExtracts(spark, source_dir))
    )
    session_view_df = mart.publish_views()["v_supplier_delivery_performance"]
    catalog_view_df = spark.newSession().table(
        "one_scan.v_supplier_delivery_performance"
    )
    plan = get_query_plan(catalog_view_df)
    assert catalog_view_df.dtypes == session_view_df.dtypes
    assert values(catalog_view_df) == values(session_view_df)
    # The table is written without validation, so both copies of pack 1 join to its piece twice
    # and every resulting row is counted.
    assert values(catalog_view_df) == [
        (None, None, 1, 0, 1, 0, 6, 6),
        (4, "Saw Oy", 7, 5, 2, 71.4, 1, 6),
    ]
    assert plan.count("FileScan") == 1
