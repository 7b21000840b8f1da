"""Tests for the mart's business rules against manually calculated cases."""

from datetime import datetime

import pytest

from packyard.plans.audit.queries import pack_status_audit
from packyard.plans.mart import queries
from tests.support import (
    make_line,
    make_single_supplier_tables,
    make_pack,
    piece,
    get_sample_dir,
    values,
)

AS_OF = datetime(2024, 3, 10, 12)
MARCH_1 = "2024-03-01"

# Input: due, finished, metres, packs, volume, and the counters for metres done, packs in stock and
# packs shipped. Expected: pending metres and volume, fulfilment, overdue, days since due, active
# in the mart and active in the fulfilment report.
LINE_CASES = {
    "partly received": (
        (MARCH_1, False, 1000, 10, 4, 400, 3, 1),
        (600, 2.4, 40, 1, 9, 1, True),
    ),
    "due today": (("2024-03-10", False, 1000, 10, 4), (1000, 4, 0, 1, 0, 1, True)),
    "not due": (
        ("2024-03-15", False, 300, 3, 1.5, 100, 1, 0),
        (200, 1.1, 33.3, 0, -5, 1, True),
    ),
    "no due date": ((None, False, 1000, 10, 4), (1000, 4, 0, None, None, 1, True)),
    "finished, undated": ((None, True, 1000, 10, 4), (1000, 4, 0, 0, None, 0, False)),
    "too much": (
        (MARCH_1, False, 1000, 10, 4, 1200, 12, 0),
        (-200, -0.8, 120, 0, 9, 0, False),
    ),
    "nothing ordered": ((MARCH_1, False, 0, 0, 0), (0, 0, None, 0, 9, 0, True)),
    "unknown amounts": (
        (MARCH_1, None, None, None, None),
        (None, None, None, 0, 9, 1, True),
    ),
    "late, inactive": (
        (MARCH_1, False, 400, 2, 1.6, 49, 2, 0),
        (351, 1.404, 12.3, 1, 9, 0, False),
    ),
}

# Input: pack fields. Expected: status, shipped flag and allocated flag.
STATUS_CASES = [
    (
        {"wrote_off": True, "actual_used": MARCH_1, "shipment_id": 5},
        ("maha_kantud", 1, 0),
    ),
    ({"actual_used": MARCH_1, "shipment_id": 5}, ("tarbitud", 1, 0)),
    ({"shipment_id": 5, "contract_delivery_id": 6}, ("ekspedeeritud", 1, 1)),
    (
        {"bron": True, "processing_work_id_in": 8, "account_id_stock": 2},
        ("reserveeritud", 0, 1),
    ),
    ({"contract_id": 7}, ("reserveeritud", 0, 0)),
    ({"processing_work_id_in": 8, "account_id_stock": 2}, ("tootmises", 0, 0)),
    ({"account_id_stock": 2}, ("ekspedeeritud", 0, 0)),
    ({"account_id_stock": 1, "bron": False, "wrote_off": False}, ("vaba", 0, 0)),
    ({}, ("vaba", 0, 0)),
]

# Input: due, sent and arrival times. Expected: days late and on-time flag.
TIMELINESS_CASES = [
    ((MARCH_1, "2024-02-27", "2024-03-04"), (3, 0)),
    ((MARCH_1, "2024-02-27", None), (-3, 1)),
    ((MARCH_1, None, "2024-03-01 23:00"), (0, 1)),
    (("2024-03-01 23:59", None, "2024-03-02 00:01"), (1, 0)),
    ((MARCH_1, None, None), (None, None)),
    ((None, None, "2024-03-04"), (None, 0)),
]


def test_order_line_cases(spark, extracts):
    line_columns = ("due", "finished", "meters", "packs", "volume")
    counter_columns = ("meters_done", "packs_stock", "packs_shipped")
    lines, counters = [], []
    for line_id, (name, (inputs, _)) in enumerate(LINE_CASES.items()):
        lines.append(
            make_line(
                line_id, mark=name, volume_coef=0.004, **dict(zip(line_columns, inputs))
            )
        )
        if inputs[5:]:
            counters.append(
                {
                    "contract_delivery_id": line_id,
                    **dict(zip(counter_columns, inputs[5:])),
                }
            )
    source = extracts(
        **make_single_supplier_tables(),
        contract_delivery=lines,
        delivery_filled=counters,
    )

    mart_rows = values(
        queries.purchase_order_lines(spark, source, AS_OF),
        *(
            "order_mark",
            "pending_meters",
            "pending_volume",
            "fulfillment_pct",
            "is_overdue",
        ),
        *("days_since_due", "is_active"),
    )
    report_active_flags = dict(
        values(queries.delivery_fulfillment_report(spark, source), "mark", "active")
    )
    actual = {
        name: (*metrics, report_active_flags[name]) for name, *metrics in mart_rows
    }
    assert actual == {name: expected for name, (_, expected) in LINE_CASES.items()}


def test_status_cases(spark, extracts):
    source = extracts(
        product=[make_pack(n, **fields) for n, (fields, _) in enumerate(STATUS_CASES)]
    )
    audit_df = pack_status_audit(spark, source)
    actual = values(
        audit_df, "product_id", "material_status", "is_shipped", "is_allocated"
    )
    assert actual == [(n, *expected) for n, (_, expected) in enumerate(STATUS_CASES)]


def test_status_audit_filters_by_product_ids_and_uses_custom_own_stock_id(
    spark, extracts
):
    source = extracts(product=[make_pack(n, account_id_stock=n) for n in (1, 2, 3)])
    audit_df = pack_status_audit(spark, source, product_ids=[1, 2], own_stock_id=2)
    assert values(audit_df, "product_id", "material_status") == [
        (1, "ekspedeeritud"),
        (2, "vaba"),
    ]


def test_timeliness_cases(spark, extracts):
    cases = [(n, *inputs) for n, (inputs, _) in enumerate(TIMELINESS_CASES)]
    source = extracts(
        contract_delivery=[make_line(n, due=due) for n, due, _, _ in cases],
        purchase_waybill=[
            {"id": n, "sentdate": sent, "arrival_date": arrived}
            for n, _, sent, arrived in cases
        ],
        product=[
            make_pack(n, purchase_contract_row_id=n, purchase_waybill_id=n)
            for n, *_ in cases
        ],
    )
    timeliness_df = queries.pack_arrival_timeliness(spark, source)
    assert values(timeliness_df, "product_id", "days_late", "is_on_time") == [
        (n, *expected) for n, (_, expected) in enumerate(TIMELINESS_CASES)
    ]


@pytest.fixture
def mixed_delivery(extracts):
    """Create extracts with four packs.

    One has three lengths and is ten days late, one is two days early, one has no due date and
    one has no piece rows.
    """
    return extracts(
        **make_single_supplier_tables(),
        contract_delivery=[make_line(1, due="2024-03-05"), make_line(2)],
        purchase_waybill=[
            {"id": 1, "sentdate": "2024-03-15"},
            {"id": 2, "sentdate": "2024-03-03"},
        ],
        product=[
            make_pack(1, purchase_waybill_id=1),
            make_pack(2, purchase_waybill_id=2),
            make_pack(3, purchase_waybill_id=2, purchase_contract_row_id=2),
            make_pack(4, purchase_waybill_id=1),
        ],
        product_piece=[
            piece(1, 3000),
            piece(1, 3300),
            piece(1, 3600),
            piece(2),
            piece(3),
        ],
    )


def test_load_meters_are_excluded_from_volume_and_bundle_counts_are_integers(
    spark, extracts
):
    bundle_sizes = [8, 0, 1, None]
    counters = {"meters_shipped": 100, "load_meters_shipped": 50, "pieces_done": 110}
    source = extracts(
        **make_single_supplier_tables(),
        contract_delivery=[
            make_line(n, meters=1000, volume_coef=0.004, pieces=100, bundle_size=size)
            for n, size in enumerate(bundle_sizes)
        ],
        delivery_filled=[
            {"contract_delivery_id": n, **counters} for n in range(len(bundle_sizes))
        ],
    )
    report_df = queries.delivery_fulfillment_report(spark, source)
    amounts = values(
        report_df,
        "meters_shipped",
        "meters_balance",
        "volume_shipped",
        "volume_balance",
    )
    assert set(amounts) == {(150, 850, 0.4, 3.6)}
    bundles = values(report_df, "bundles", "bundles_done", "bundles_needed")
    assert bundles == [(None, None, None)] * 3 + [(12, 13, -1)]


def test_line_with_null_meters_counts_toward_shipped_but_not_balance(spark, extracts):
    source = extracts(
        **make_single_supplier_tables(),
        contract_delivery=[make_line(1, meters=100), make_line(2)],
        delivery_filled=[
            {"contract_delivery_id": 1, "meters_shipped": 30},
            {"contract_delivery_id": 2, "meters_shipped": 20},
        ],
    )
    report_df = queries.contract_goods_report(spark, source)
    assert values(report_df, "meters", "meters_shipped", "meters_balance") == [
        (100, 50, 70)
    ]


def test_mart_tables_have_expected_column_counts(spark):
    source = get_sample_dir("sf0.001")
    assert len(queries.purchase_order_lines(spark, source).columns) == 63
    assert len(queries.purchase_material_products(spark, source).columns) == 66
