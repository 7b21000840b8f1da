"""One test per report covering nulls, ties and boundaries, with hand-calculated expected rows."""

import hashlib
from datetime import date, datetime, timedelta

import pytest

from packyard.plans.catalog import REPORTS
from tests.support import (
    make_line,
    make_single_supplier_tables,
    make_pack,
    piece,
    values,
)

MAY_START = date(2025, 5, 1)
MAY_END = "2025-05-31 23:59:59"


@pytest.fixture
def report(spark, extracts):
    """Return a function that runs a report on the single-supplier tables plus the given rows.

    The function returns the report's rows, optionally limited to the given columns.
    """

    def run_report(name, columns="", **tables):
        base_tables = make_single_supplier_tables()
        source = extracts(
            **base_tables
            | {t: [*base_tables.get(t, []), *rows] for t, rows in tables.items()}
        )
        return values(REPORTS[name](spark, source), *columns.split())

    return run_report


def make_code(kind, code_id, name=None, **fields):
    return {"kind": kind, "id": code_id, "name": name, **fields}


def make_counters(line_id, **fields):
    return {"contract_delivery_id": line_id, **fields}


def make_produced_pack(pack_id, by=None, into=None, **fields):
    return {
        "id": pack_id,
        "processing_work_id_out": by,
        "processing_work_id_in": into,
        **fields,
    }


def make_log_entries(*rows):
    columns = ("product_id", "description", "wr_created")
    return [
        {"id": log_id, **dict(zip(columns, row))}
        for log_id, row in enumerate(rows, start=1)
    ]


def make_dated_contracts(*supplier_dates):
    """Build contracts with IDs from 11, each with a goods row for article 1 that shares its ID."""
    contracts = list(enumerate(supplier_dates, start=11))
    return {
        "trade_contract": [
            {"id": n, "account_id_supplier": supplier_id, "sentdate": sent_date}
            for n, (supplier_id, sent_date) in contracts
        ],
        "contract_goods": [
            {"id": n, "contract_id": n, "article_id": 1} for n, _ in contracts
        ],
    }


def test_goods_specifications_fall_back_only_on_null_and_count_undated_invoices(report):
    assert report(
        "goods_specifications",
        "contract_goods_id length_min article_name species_name invoice_count last_invoice_date",
        code_list=[
            make_code("grade", 1, "Same id, other kind"),
            make_code("article", 1, article_base="", article_der="unused"),
            make_code("article", 2, article_der="Batten"),
        ],
        contract_goods=[
            {"id": 2, "article_id": 1, "length": 3000},
            {"id": 3, "article_id": 2, "length_min": 0, "length": 3000},
        ],
        goods_invoice=[
            {"contract_goods_id": 2, "invoice_date": invoice_date}
            for invoice_date in (None, "2025-01-02", "2025-01-02")
        ],
    ) == [
        (1, None, None, None, None, None),
        (2, 3000, "", None, 3, datetime(2025, 1, 2)),
        (3, 0, "Batten", None, None, None),
    ]


def test_lineage_columns_are_null_from_first_unmatched_join(report):
    assert (
        report(
            "pack_purchase_lineage",
            """product_id order_line_id spec_length_min purchase_contract_id purchase_contract_number
        supplier_id""",
            trade_contract=[{"id": 2, "number": 8, "account_id_supplier": 99}],
            contract_goods=[
                {"id": 2, "contract_id": 2},
                {"id": 3, "contract_id": 99, "length": 2400},
            ],
            contract_delivery=[
                make_line(n, contract_goods_id=n, purchase=False, archived=True)
                for n in (1, 2, 3, 4)
            ],
            product=[
                *(make_pack(n, purchase_contract_row_id=n) for n in range(1, 6)),
                make_produced_pack(6),
            ],
        )
        == [
            (1, 1, None, 1, "K-7", 4),
            (2, 2, None, 2, "8", None),
            (3, 3, 2400, None, None, None),
            (4, 4, None, None, None, None),
            (5, None, None, None, None, None),
        ]
    )


def test_whereabouts_keep_pack_foreign_keys_and_ignore_sales_line_contract(report):
    assert (
        report(
            "pack_whereabouts",
            """product_id processing_work_received work_in_status sales_contract_id customer_name
        sales_delivery_id stock_account_id stock_name""",
            code_list=[make_code("enum", 3, "Started")],
            processing_work=[{"id": 5, "work_status_id": 3}],
            contract_delivery=[make_line(2, purchase=False)],
            product=[
                make_pack(
                    1, processing_work_id_in=5, contract_id=1, account_id_stock=4
                ),
                make_pack(2, contract_delivery_id=2),
                make_pack(
                    3,
                    processing_work_id_in=9,
                    contract_id=9,
                    contract_delivery_id=9,
                    account_id_stock=9,
                ),
            ],
        )
        == [
            (1, 5, "Started", 1, "Own yard", None, 4, "Saw Oy"),
            (2, None, None, None, None, 2, None, None),
            (3, 9, None, None, None, None, 9, None),
        ]
    )


def test_main_length_selects_one_record_and_breaks_ties_by_longest(report):
    pieces = [
        piece(1, 3000, 2),
        piece(1, 3000, 2),
        piece(1, 2400.5, 3),
        piece(1, 6000, None),
    ]
    pieces += [piece(2, None), piece(2, 2100), piece(2, 2700), piece(3, None, None)]
    assert report("pack_main_length", product_piece=pieces) == [
        (1, 2400.5, 3, 4),
        (2, 2700, 1, 3),
        (3, None, None, 1),
    ]


def test_null_profile_rounds_half_up_and_omits_empty_tables(report):
    log_entries = make_log_entries((None, ""), *[(0, " ")] * 15)
    assert report(
        "null_profile",
        "column_name total_rows null_count null_pct",
        product_log=log_entries,
    ) == [
        ("description", 16, 0, 0),
        ("id", 16, 0, 0),
        ("product_id", 16, 1, 6.3),
        ("user_id", 16, 16, 100),
        ("wr_created", 16, 16, 100),
    ]


def test_keyword_matching_is_case_insensitive_and_accent_sensitive(report):
    descriptions = [
        "Network",
        "Network",
        "network",
        "TÖÖSSE",
        "work töö",
        "too",
        "to\u0308o\u0308",
        None,
    ]
    assert report(
        "work_keyword_frequency",
        product_log=make_log_entries(*((1, text) for text in descriptions)),
    ) == [
        ("Network", 2),
        ("TÖÖSSE", 1),
        ("network", 1),
        ("work töö", 1),
    ]


def test_key_violations_truncate_lengths_and_compare_strings_exactly(report):
    assert report(
        "key_violations",
        trade_contract=[{"id": 2, "number": 7}],
        product=[
            make_pack(n, number1=label)
            for n, label in enumerate(["a", "A", "a ", "", None, None])
        ],
        product_piece=[
            piece(1, 3600.2),
            piece(1, 3600.7),
            piece(1, 3601),
            piece(2, None),
        ],
    ) == [
        ("contract_number", "7", None, "duplicate", 2),
        ("pack_label", None, None, "null_key", 2),
        ("pack_length", "1", "3600", "duplicate", 2),
        ("pack_length", "2", None, "null_key", 1),
    ]


def test_job_lookup_returns_distinct_jobs_with_unused_purchased_packs(report):
    assert report(
        "production_job_lookup",
        "id archived",
        processing_work=[{"id": n, "archived": True} for n in (1, 2, 3, 4)],
        product=[
            *(
                make_pack(n, processing_work_id_in=job_id)
                for n, job_id in [(1, 1), (2, 1), (3, 99), (4, None)]
            ),
            make_pack(5, processing_work_id_in=2, actual_used="2025-01-01"),
            make_pack(6, processing_work_id_in=3, wrote_off=True),
            make_produced_pack(7, into=4),
        ],
    ) == [(1, True)]


def test_recall_counts_each_pack_once_at_minimum_depth(report):
    assert report(
        "supplier_recall_reach",
        contract_delivery=[make_line(1)],
        product=[
            make_pack(1, processing_work_id_in=1),
            make_pack(2, processing_work_id_out=2, contract_id=1),
            make_produced_pack(3, by=1, into=2, contract_id=1, shipment_id=7),
            make_produced_pack(4, by=2, into=1, contract_id=1),
            make_produced_pack(5, by=2, contract_id=99),
            make_produced_pack(6, by=8, contract_id=1),
        ],
    ) == [(4, 1, 3, 1, 1, 2)]


def test_lots_connect_packs_via_input_or_output_job_and_allow_single_pack_lots(report):
    packs = [
        make_pack(5, processing_work_id_in=1),
        make_produced_pack(3, 1, 2),
        make_produced_pack(4, into=2),
        make_produced_pack(7, 9, 9),
        make_pack(8),
    ]
    assert report("production_lots", product=packs) == [
        (3, 3, 3, 1, 2),
        (4, 3, 3, 1, 2),
        (5, 3, 3, 1, 2),
        (7, 7, 1, 0, 1),
    ]


def test_yield_counts_rework_as_input_and_output_and_is_null_without_consumed_volume(
    report,
):
    consumed_fields = {"actual_used": "2025-01-01"}
    assert report(
        "production_job_yield",
        "work_id input_packs unconsumed_packs output_packs consumed_m3 output_m3 yield_pct",
        processing_work=[{"id": n} for n in (1, 2, 3)],
        product=[
            make_produced_pack(1, into=1, volume=2, **consumed_fields),
            make_produced_pack(2, 1, 1, volume=3),
            make_produced_pack(3, 1, 2, **consumed_fields),
        ],
    ) == [(1, 2, 1, 2, 2, 3, 150), (2, 1, 0, 0, 0, 0, None), (3, 0, 0, 0, 0, 0, None)]


def test_stranded_inputs_require_finished_or_archived_job(report):
    assert report(
        "stranded_job_inputs",
        "product_id work_id purchase_value",
        code_list=[make_code("enum", 1, "Finished")],
        contract_delivery=[make_line(1, price_m3=100)],
        processing_work=[
            {"id": 1, "work_status_id": 1},
            {"id": 2, "archived": True},
            {"id": 3},
        ],
        product=[
            make_pack(1, processing_work_id_in=1, volume=1.5),
            *(make_pack(job_id, processing_work_id_in=job_id) for job_id in (2, 3, 99)),
            make_pack(4, processing_work_id_in=1, bron=True),
            make_produced_pack(5, into=1),
        ],
    ) == [(1, 1, 150), (2, 2, None)]


def test_contract_progress_flags_completed_and_archived_overdue_contracts(report):
    assert report(
        "purchase_contract_progress",
        "purchase_contract_id order_lines awaited_lines overdue_lines next_due_date attention",
        trade_contract=[
            {"id": n, "account_id_supplier": 4, "archived": n == 2} for n in (2, 3)
        ],
        contract_goods=[{"id": n, "contract_id": n} for n in (2, 3)],
        contract_delivery=[
            make_line(1, meters=5, packs=1, due="2025-06-16 12:00"),
            make_line(
                2, contract_goods_id=2, meters=5, packs=0, due="2025-06-16 11:59"
            ),
            make_line(
                3,
                contract_goods_id=3,
                meters=5,
                packs=1,
                due="2025-01-01",
                finished=True,
            ),
        ],
    ) == [
        (1, 1, 1, 0, datetime(2025, 6, 16, 12), None),
        (2, 1, 0, 1, None, "archived_but_overdue"),
        (3, 1, 0, 0, None, "ready_to_archive"),
    ]


def test_status_overrides_count_status_once_when_multiple_rules_match(report):
    packs = [
        make_pack(1, wrote_off=True, shipment_id=1, account_id_stock=4, volume=2),
        make_pack(2, shipment_id=1, account_id_stock=4, bron=True),
        make_pack(3, wrote_off=None, bron=True),
    ]
    assert report("status_overrides", product=packs) == [
        ("ekspedeeritud", "reserveeritud", 1, 0),
        ("maha_kantud", "ekspedeeritud", 1, 2),
    ]


def test_lateness_percentiles_are_not_interpolated(report):
    arrivals = {1: "2025-01-08 23:00", 2: "2025-01-11 00:01", 3: "2025-02-09", 4: None}
    assert report(
        "lateness_percentiles",
        contract_delivery=[make_line(1, due="2025-01-10 23:59")],
        purchase_waybill=[
            {"id": n, "sentdate": sent_date} for n, sent_date in arrivals.items()
        ],
        product=[
            make_pack(n, purchase_waybill_id=waybill_id)
            for n, waybill_id in enumerate([1] * 5 + [2] * 4 + [3, 4])
        ],
    ) == [(4, 10, -2, 1, 30)]


def test_ageing_buckets_have_inclusive_bounds_and_sum_to_totals(report):
    lines = [
        make_line(
            days_overdue,
            due=datetime(2025, 6, 16) - timedelta(days_overdue),
            meters=10,
            meter_price=2 if days_overdue else None,
        )
        for days_overdue in (0, 7, 8, 30, 31, 90, 91)
    ]
    expected_buckets = [
        ("0-7", 2, 16, 12, 1),
        ("31-90", 2, 20, 40, 0),
        ("8-30", 2, 20, 40, 0),
        ("91+", 1, 10, 20, 0),
    ]
    assert report(
        "overdue_ageing",
        contract_delivery=[
            *lines,
            make_line(100, due="2020-01-01"),
            make_line(101, meters=10),
        ],
        delivery_filled=[make_counters(7, meters_done=4), make_counters(8)],
    ) == [
        (supplier_id, *bucket)
        for supplier_id in (None, 4)
        for bucket in [*expected_buckets, ("all", 7, 66, 112, 1)]
    ]


def test_commitments_close_only_on_non_null_counters_and_unmatched_trader_has_no_fallback(
    report,
):
    open_line_fields = {"meters": 10, "packs": 2, "due": MAY_END}
    assert report(
        "open_commitments",
        code_list=[make_code("user", 1, "Mari")],
        trade_contract=[
            {"id": 2, "user_id_trader": 1},
            {"id": 3, "user_id_trader": 1, "user_id_trader_seller": 9},
        ],
        contract_delivery=[
            make_line(
                1,
                contract_id=2,
                archived=True,
                meter_price=3,
                volume_coef=0.5,
                **open_line_fields,
            ),
            *(
                make_line(n, contract_id=contract_id, **open_line_fields)
                for n, contract_id in [(2, 2), (3, 2), (4, 99)]
            ),
            make_line(5, contract_id=3, meters=1),
        ],
        delivery_filled=[
            make_counters(1, meters_done=6),
            make_counters(2, packs_shipped=2),
            make_counters(3, packs_shipped=2, packs_stock=0),
        ],
    ) == [
        (None, None, None, 1, 1, 1, 0, 0, 1),
        ("Mari", None, MAY_START, 2, 1, 14, 2, 12, 1),
    ]


def test_uninvoiced_receipts_treat_zero_as_valid_price(report):
    assert report(
        "uninvoiced_receipts",
        contract_delivery=[make_line(1, price_m3=100), make_line(2, price_m3=0)],
        purchase_waybill=[
            {"id": 1, "sentdate": "2025-04-01", "arrival_date": MAY_END},
            {"id": 2},
        ],
        product=[
            *(
                make_pack(n, purchase_contract_row_id=n, purchase_waybill_id=1)
                for n in (1, 2, 3)
            ),
            make_pack(4, purchase_waybill_id=1, invoice_id=1),
            make_pack(5, purchase_waybill_id=2),
        ],
        product_piece=[piece(1), *map(piece, range(1, 6))],
    ) == [(None, MAY_START, 1, 1, 1, 0, 1), (4, MAY_START, 2, 1, 3, 200, 0)]


def test_spend_ranking_breaks_ties_by_id_and_keeps_same_name_suppliers_separate(report):
    assert report(
        "supplier_spend_ranking",
        **make_dated_contracts(
            (4, "2024-12-31 23:59"), (3, "2024-01-01"), (4, "2025-01-01"), (4, None)
        ),
        trade_account=[{"id": 3, "name": "Saw Oy"}],
        contract_delivery=[
            *(
                make_line(n, contract_goods_id=n, volume=2, price_m3=50)
                for n in (11, 12, 13, 14)
            ),
            make_line(15, contract_goods_id=11, volume=-2, price_m3=-50),
        ],
    ) == [
        (2024, 3, "Saw Oy", 100, 1, 0.5, 0.5),
        (2024, 4, "Saw Oy", 100, 2, 0.5, 1),
        (2025, 4, "Saw Oy", 100, 1, 1, 1),
    ]


def test_price_trend_is_volume_weighted_and_skips_empty_months(report):
    line_terms = [(11, 3, 100), (11, 1, 200), (12, 5, 0), (13, 2, 250)]
    assert report(
        "purchase_price_trend",
        **make_dated_contracts((4, "2024-01-31"), (4, "2024-06-01"), (4, MAY_END)),
        code_list=[make_code("article", 1, article_group_id=6)],
        contract_delivery=[
            make_line(n, contract_goods_id=goods_id, volume=volume, price_m3=price)
            for n, (goods_id, volume, price) in enumerate(line_terms)
        ],
    ) == [
        (6, date(2024, 1, 1), 2, 4, 125, None, None),
        (6, MAY_START, 1, 2, 250, date(2024, 1, 1), 2),
    ]


def test_valuation_distinguishes_subtotal_from_null_warehouse(report):
    assert report(
        "stock_valuation",
        code_list=[make_code("species", 1, "Pine")],
        contract_delivery=[make_line(1, price_m3=10)],
        product=[
            make_pack(1, species_id=1, account_id_stock=1),
            make_pack(2, purchase_contract_row_id=9),
            make_pack(3),
        ],
        product_piece=[piece(1), piece(1), piece(1, m3=None), piece(2, m3=5)],
    ) == [
        (0, None, None, None, 2, 7, 20, 5),
        (1, "vaba", None, None, 2, 7, 20, 5),
        (2, "vaba", None, None, 1, 5, 0, 5),
        (2, "vaba", 1, None, 1, 2, 20, 0),
        (3, "vaba", None, None, 1, 5, 0, 5),
        (3, "vaba", 1, "Pine", 1, 2, 20, 0),
    ]


def test_oldest_packs_break_ties_by_id_and_exclude_undated_packs(report):
    assert report(
        "oldest_free_packs",
        "age_rank product_id days_in_stock group_packs",
        purchase_waybill=[{"id": 1, "sentdate": "2025-06-01"}],
        product=[
            *(make_pack(n, wr_created="2025-06-15 23:59") for n in range(1, 6)),
            make_pack(6, wr_created="2025-06-16", purchase_waybill_id=1),
            make_pack(7),
            make_pack(8, wr_created="2020-01-01", bron=True),
        ],
    ) == [(1, 6, 15, 6), (2, 1, 1, 6), (3, 2, 1, 6), (4, 3, 1, 6), (5, 4, 1, 6)]


def test_stock_count_sample_size_rounds_up_per_warehouse(report):
    def sort_by_hash(ids):
        return sorted(
            ids, key=lambda n: hashlib.sha256(f"2025-06-16:{n}".encode()).hexdigest()
        )

    ids_by_warehouse = {None: range(50), 1: range(100, 151)}
    packs = [
        make_produced_pack(n, account_id_stock=warehouse_id)
        for warehouse_id, ids in ids_by_warehouse.items()
        for n in ids
    ]
    assert report(
        "stock_count_sample",
        "stock_account_id warehouse_packs sample_size draw_number product_id",
        product=[
            *packs,
            make_produced_pack(200, shipment_id=1),
            make_produced_pack(201, account_id_stock=4, wrote_off=True),
        ],
    ) == [
        (None, 50, 1, 1, sort_by_hash(ids_by_warehouse[None])[0]),
        (1, 51, 2, 1, sort_by_hash(ids_by_warehouse[1])[0]),
        (1, 51, 2, 2, sort_by_hash(ids_by_warehouse[1])[1]),
    ]


def test_flows_keep_unknown_suppliers_and_return_null_share_for_zero_volume(report):
    assert (
        report(
            "supplier_customer_flows",
            """customer_id supplier_id packs shipped_packs sales_contracts volume_m3 purchase_value
        customer_share""",
            trade_contract=[
                {"id": 2, "account_id": 1},
                {"id": 3, "account_id": 4},
                {"id": 4, "account_id": 9},
            ],
            contract_delivery=[make_line(1, price_m3=10)],
            product=[
                make_pack(1, contract_id=1, shipment_id=1),
                *(make_pack(n, contract_id=n) for n in (2, 3, 4)),
                make_pack(5, contract_id=1, purchase_contract_row_id=9),
            ],
            product_piece=[
                piece(1),
                piece(1),
                piece(2),
                piece(3, m3=None),
                piece(4),
                piece(5),
            ],
        )
        == [
            (1, None, 1, 0, 1, 1, 0, 0.25),
            (1, 4, 2, 1, 2, 3, 30, 0.75),
            (4, 4, 1, 0, 1, 0, 0, None),
        ]
    )


def test_sales_line_coverage_compares_calendar_dates_and_clamps_shortfall_at_zero(
    report,
):
    sales_line_fields = {"purchase": False, "archived": None, "due": "2025-05-31"}
    assert report(
        "sales_line_coverage",
        "sales_line_id usable_packs shipped_packs late_packs last_arrival short_packs",
        contract_delivery=[
            make_line(1, packs=2, **sales_line_fields),
            make_line(2, packs=2, **sales_line_fields),
            make_line(3, **sales_line_fields),
            make_line(4, purchase=None),
        ],
        purchase_waybill=[
            {"id": 1, "arrival_date": MAY_END},
            {"id": 2, "sentdate": "2025-06-01"},
        ],
        product=[
            *(
                make_pack(n, contract_delivery_id=1, purchase_waybill_id=n)
                for n in (1, 2)
            ),
            make_produced_pack(3, contract_delivery_id=1, shipment_id=1),
            make_produced_pack(4, contract_delivery_id=2, wrote_off=True),
        ],
    ) == [
        (1, 3, 1, 1, datetime(2025, 6, 1), 0),
        (2, 0, 0, 0, None, 2),
        (3, 0, 0, 0, None, None),
    ]


def test_null_foreign_keys_are_not_broken_references_and_empty_tables_report_zero(
    report,
):
    rows = report(
        "broken_references",
        goods_invoice=[{"contract_goods_id": n} for n in (1, None, 8, 8, 9)],
    )
    assert len(rows) == 14
    assert [row for row in rows if row[2:] != (0, 0, 0, 0)] == [
        ("contract_goods", "contract_id", 1, 0, 0, 0),
        ("goods_invoice", "contract_goods_id", 5, 1, 3, 2),
        ("trade_contract", "account_id", 1, 0, 0, 0),
        ("trade_contract", "account_id_supplier", 1, 0, 0, 0),
    ]


def test_mart_exclusions_use_first_matching_reason(report):
    assert report(
        "mart_exclusions",
        trade_contract=[{"id": 2}],
        contract_goods=[{"id": 2, "contract_id": 2}, {"id": 3}],
        contract_delivery=[
            *(make_line(n, contract_goods_id=n, volume=n) for n in (1, 2, 3, 4)),
            make_line(5, purchase=None, archived=True),
            make_line(6, archived=True, contract_goods_id=None),
            make_line(7, archived=None),
        ],
        product=[make_pack(1, volume=2), make_pack(2), make_produced_pack(3)],
        product_piece=[piece(1), piece(1), piece(3)],
    ) == [
        ("contract_delivery", "archived", 1, 0),
        ("contract_delivery", "archived_unknown", 1, 0),
        ("contract_delivery", "loaded", 1, 1),
        ("contract_delivery", "no_contract", 1, 3),
        ("contract_delivery", "no_goods", 1, 4),
        ("contract_delivery", "no_supplier", 1, 2),
        ("contract_delivery", "not_purchase", 1, 0),
        ("product", "loaded", 1, 2),
        ("product", "not_purchased", 1, 0),
        ("product", "unmeasured", 1, 0),
    ]


def test_reconciliation_defaults_missing_counters_to_zero_and_lists_only_mismatches(
    report,
):
    assert report(
        "counter_reconciliation",
        contract_delivery=[
            make_line(1, archived=True),
            make_line(2),
            make_line(3),
            make_line(4),
            make_line(5, purchase=False),
        ],
        delivery_filled=[
            make_counters(2, packs_stock=1),
            make_counters(3),
            make_counters(5, packs_done=9),
        ],
        product=[
            make_pack(1, account_id_stock=4),
            make_pack(2, shipment_id=1, wrote_off=True),
            make_pack(3, wrote_off=True),
        ],
    ) == [(1, 0, 3, 0, 1, 0, 1), (2, 0, 0, 1, 0, 0, 0)]


def test_specification_deviations_count_null_codes_but_not_null_dimensions(report):
    assert report(
        "specification_deviations",
        contract_goods=[
            {"id": 2, "contract_id": 1, "species_id": 1, "height": 22, "length": 3000}
        ],
        contract_delivery=[make_line(1, contract_goods_id=2)],
        product=[
            make_pack(1, species_id=1, grade_id=5, height_purchase=22),
            make_pack(2, height_purchase=21.99),
            make_pack(3),
        ],
        product_piece=[
            piece(1, 3000.9),
            piece(1, None),
            piece(2, 2999.9),
            piece(2, 3001),
        ],
    ) == [(4, 3, 2, 0, 0, 1, 1)]


def test_duplicate_waybills_ignore_case_and_padding_and_require_same_date(report):
    waybills = [
        ("ab-1", "2025-05-31"),
        (" AB-1 ", MAY_END),
        ("Ab-1", MAY_END),
        ("ab-1", "2025-06-01"),
    ]
    waybills += [
        ("ab 1", MAY_END),
        ("ä", MAY_END),
        ("Ä", MAY_END),
        *[(" ", MAY_END), ("x", None)] * 2,
    ]
    assert report(
        "duplicate_waybills",
        purchase_waybill=[
            {"id": n, "number_seller": number, "sentdate": sent_date}
            for n, (number, sent_date) in enumerate(waybills)
        ],
        product=[make_pack(n, purchase_waybill_id=n // 2) for n in range(4)],
    ) == [
        (1, 0, "AB-1", date(2025, 5, 31), 3, 2),
        (2, 0, "AB-1", date(2025, 5, 31), 3, 0),
    ]


def test_work_assignments_match_full_description_and_compare_ids_numerically(report):
    log_entries = make_log_entries(
        (1, " ADDED TO WORK 007 ", "2025-02-01"),
        (1, "Added to work 7", None),
        (1, "LISATUD TÖÖSSE 3", "2025-01-01"),
        *(
            (2, text)
            for text in [
                "Added to work 1",
                "Added to work 1234567890",
                "Added to work 1!",
            ]
        ),
        *[(None, "Added to work 1")] * 2,
    )
    assert report("repeated_work_assignments", product_log=log_entries) == [
        (1, 3, 2, 7, 3)
    ]


def test_latest_work_entry_is_selected_by_timestamp_then_id(report):
    log_entries = make_log_entries(
        (1, "Removed from work 5", MAY_END),
        (1, "Added to work 6", MAY_END),
        (1, "Removed from work 6", None),
        (1, "Shipped", "2025-06-01"),
        (2, "Eemaldatud tööst 9", "2025-06-01"),
        (2, "Added to work 6", MAY_END),
        (3, "Added to work 6", MAY_END),
    )
    packs = [make_pack(1), make_pack(2), make_pack(3, bron=True)]
    rows = report("free_packs_logged_in_work", product=packs, product_log=log_entries)
    assert rows == [(1, 2, 6, datetime.fromisoformat(MAY_END))]


def test_profitability_reports_cost_of_unpriced_packs_separately(report):
    sold_fields = {"shipment_id": 1, "contract_id": 1}
    assert report(
        "sales_contract_profitability",
        trade_contract=[{"id": 2, "account_id": 99}],
        contract_delivery=[
            make_line(1, price_m3=100),
            make_line(2, price_m3=250),
            make_line(3, price_m3=0),
        ],
        product=[
            make_pack(1, volume=8, processing_work_id_in=1),
            make_produced_pack(
                2, by=1, volume=1, contract_delivery_id=2, **sold_fields
            ),
            make_produced_pack(3, by=1, volume=3, **sold_fields),
            make_pack(4, volume=1, contract_delivery_id=2, **sold_fields),
            make_pack(
                5, volume=1, contract_delivery_id=3, shipment_id=1, contract_id=2
            ),
            make_pack(6, volume=1, contract_delivery_id=2, contract_id=1),
        ],
    ) == [(1, 1, 3, 2, 1, 500, 300, 600, 0.6), (2, 99, 1, 0, 0, 0, 100, 0, None)]


def test_dwell_curve_censors_unused_packs_at_current_age(report):
    def make_dated_pack(pack_id, created_day, used_day=None):
        return make_pack(
            pack_id,
            wr_created=f"2025-06-{created_day}",
            actual_used=used_day and f"2025-06-{used_day}",
        )

    packs = [
        make_dated_pack(1, 10, "09"),
        make_dated_pack(2, 14),
        make_dated_pack(3, 14, 17),
        make_dated_pack(4, 14, 16),
        make_dated_pack(5, 10, 15),
        make_dated_pack(6, 17),
        make_pack(7),
    ]
    assert report("stock_dwell_curve", product=packs) == [
        (None, 0, 5, 1, 0, 0.8),
        (None, 2, 4, 1, 2, pytest.approx(0.6)),
        (None, 5, 1, 1, 0, 0),
    ]
