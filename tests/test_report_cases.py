"""Test reports against hand-calculated results to catch bugs shared by a query and its SQL."""

from datetime import date, datetime

import pyarrow as pa
import pyarrow.parquet as pq

from packyard.plans.audit import queries as audit
from packyard.plans.purchasing import queries as purchasing
from packyard.plans.quality import queries as quality
from packyard.plans.stock import queries as stock
from packyard.sources.extracts import get_extract_path
from tests.support import (
    make_line,
    make_single_supplier_tables,
    make_pack,
    piece,
    values,
)


def make_waybills(*arrival_dates):
    return [
        {"id": waybill_id, "arrival_date": arrival_date}
        for waybill_id, arrival_date in enumerate(arrival_dates, start=1)
    ]


def test_backlog_starts_after_due_time_and_ends_when_last_pack_arrives(spark, extracts):
    source_dir = extracts(
        **make_single_supplier_tables(),
        contract_delivery=[
            make_line(1, due="2025-01-13", packs=3),
            make_line(2, due="2025-01-01", packs=1),
        ],
        purchase_waybill=make_waybills("2024-12-01", "2025-01-27"),
        product=[
            *(
                make_pack(n, purchase_waybill_id=waybill_id)
                for n, waybill_id in enumerate([1, 2, 2])
            ),
            *(
                make_pack(n, purchase_waybill_id=1, purchase_contract_row_id=2)
                for n in (8, 9)
            ),
        ],
    )
    history_df = purchasing.overdue_backlog_history(
        spark, source_dir, since=date(2025, 1, 7), as_of=datetime(2025, 2, 4)
    )
    assert values(history_df) == [
        (date(2025, 1, 13), 0, 0, 0),
        (date(2025, 1, 20), 1, 2, 1),
        (date(2025, 1, 27), 1, 2, 1),
        (date(2025, 2, 3), 0, 0, 0),
    ]


def test_empty_month_does_not_extend_rolling_window(spark, extracts):
    source_dir = extracts(
        **make_single_supplier_tables(),
        contract_delivery=[make_line(1, due="2025-01-31")],
        purchase_waybill=make_waybills("2025-01-31 23:00", "2025-03-01", "2025-04-01"),
        product=[make_pack(n, purchase_waybill_id=n) for n in (1, 2, 3)],
        product_piece=[piece(n) for n in (1, 2, 3)],
    )
    scorecard_df = purchasing.supplier_monthly_scorecard(spark, source_dir)
    assert values(
        scorecard_df, "arrival_month", "on_time_pct", "rolling_on_time_pct"
    ) == [
        (date(2025, 1, 1), 100, 100),
        (date(2025, 3, 1), 0, 50),
        (date(2025, 4, 1), 0, 0),
    ]


def test_price_exactly_five_deviations_from_median_is_not_an_outlier(spark, extracts):
    prices = [150, 190, 200, 200, 200, 210, 250.01]
    source_dir = extracts(
        code_list=[{"id": 1, "kind": "article", "article_group_id": 9}],
        contract_goods=[{"id": 1, "article_id": 1}],
        contract_delivery=[
            make_line(n, price_m3=price) for n, price in enumerate(prices)
        ],
    )
    assert values(purchasing.price_outliers(spark, source_dir)) == [
        (6, 9, 250.01, 200, 10)
    ]


def test_allocation_fills_earliest_due_line_first_with_oldest_packs(spark, extracts):
    source_dir = extracts(
        **make_single_supplier_tables(),
        contract_delivery=[
            make_line(1),
            make_line(2, purchase=False, packs=2**31 - 1),
            make_line(3, purchase=False, packs=3, due="2025-07-01"),
            make_line(4, purchase=False, packs=9, due="2025-01-01", finished=True),
        ],
        product=[
            make_pack(10),
            make_pack(11, wr_created="2025-02-01"),
            make_pack(12, wr_created="2025-01-01"),
            make_pack(13, contract_delivery_id=3),
        ],
    )
    allocation_df = stock.free_stock_allocation(spark, source_dir)
    assert values(allocation_df, "product_id", "sales_line_id", "pack_position") == [
        (10, 2, 1),
        (11, 3, 2),
        (12, 3, 1),
    ]


def test_stock_balance_carries_forward_and_outflow_never_precedes_inflow(
    spark, extracts
):
    source_dir = extracts(
        product=[
            make_pack(1, wr_created="2020-01-01", actual_used="2025-01-03", volume=2),
            make_pack(
                2,
                wr_created="2025-01-02",
                shipment_id=1,
                wr_modified="2024-01-01",
                volume=5,
            ),
            make_pack(3, wr_created="2025-01-02"),
        ]
    )
    balance_df = stock.daily_stock_balance(
        spark, source_dir, date(2025, 1, 1), datetime(2025, 1, 4)
    )
    assert [row[2:] for row in values(balance_df)] == [
        (0, 0, 1, 2),
        (2, 1, 2, 2),
        (0, 1, 1, 0),
        (0, 0, 1, 0),
    ]


def test_work_interval_ends_at_next_event_ignoring_duplicates(spark, extracts):
    entries = [
        (1, "Added to work 7"),
        (1, "Added to work 7"),
        (4, " LISATUD TÖÖSSE 08"),
        (3, "Removed from work 99"),
        (2, "Shipped"),
    ]
    source_dir = extracts(
        product_log=[
            {
                "id": n,
                "product_id": 1,
                "wr_created": datetime(2025, 1, day),
                "description": description,
            }
            for n, (day, description) in enumerate(entries)
        ]
    )
    assert values(audit.pack_work_intervals(spark, source_dir)) == [
        (0, 1, 7, datetime(2025, 1, 1), datetime(2025, 1, 3), "removal"),
        (2, 1, 8, datetime(2025, 1, 4), None, None),
    ]


def test_orphan_pack_gets_most_frequent_existing_line_with_lowest_id_on_ties(
    spark, extracts
):
    referenced_line_ids = [None, 5, 5, 3, 3, 2, 404, 404, 404]
    source_dir = extracts(
        contract_delivery=[make_line(n) for n in (2, 3, 5)],
        product=[
            make_pack(n, purchase_waybill_id=1, purchase_contract_row_id=line_id)
            for n, line_id in enumerate(referenced_line_ids)
        ],
    )
    assert values(quality.orphan_packs(spark, source_dir)) == [(0, 1, 3, 3, 2)]


def test_detects_volume_columns_outside_declared_schema(spark, extracts):
    source_dir = extracts(product=[make_pack(1)])
    path = get_extract_path(source_dir, "product")
    pq.write_table(pq.read_table(path).append_column("Net_VOL", pa.array([1.5])), path)
    assert values(quality.volume_fields(spark, source_dir)) == [
        ("product", 1, None, "net_vol", 1.5)
    ]


def test_reports_are_sorted(spark, messy_dir):
    for report, sort_exprs in [
        (audit.pack_history, "product_id id"),
        (audit.work_keyword_frequency, "-cnt"),
        (quality.null_profile, "table_name null_pct"),
    ]:
        sort_keys = report(spark, messy_dir).selectExpr(*sort_exprs.split()).collect()
        assert sort_keys == sorted(sort_keys)
