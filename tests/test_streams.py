"""Streaming tests for late and duplicate rows, restarts, and batch replay after a crash."""

from datetime import date, datetime

import pytest
from pyspark.errors import StreamingQueryException

from packyard.plans.mart.packs import purchase_material_products
from packyard.sources.extracts import ParquetExtracts
from packyard.sources.tables import StoredTable
from packyard.streaming import log, packs, receipts
from packyard.streaming.runner import read_file_stream
from tests.messy import generate_messy_tables
from tests.support import (
    assert_same_rows,
    make_line,
    make_single_supplier_tables,
    make_pack,
    piece,
    values,
    write_rows,
)

LATE_PACKS = [
    make_pack(n, purchase_waybill_id=2 if n == 3 else 1) for n in (1, 2, 3, 4)
]


class StreamHarness:
    """Write rows to source directories and run a stream until all available input is processed."""

    def __init__(self, spark, base_dir, start, *tables):
        self.spark = spark
        self.folder = base_dir
        self.start = start
        self.tables = tables
        self.target = str(base_dir / "target")
        self.deliveries = 0

    def deliver(self, *rows_per_table):
        self.drop_off(*rows_per_table)
        self.catch_up()

    def drop_off(self, *rows_per_table):
        self.deliveries += 1
        for table, rows in zip(self.tables, rows_per_table):
            write_rows(table, rows, self.folder / table / f"{self.deliveries}.parquet")

    def catch_up(self):
        streams = [
            read_file_stream(self.spark, name, self.folder / name, 1)
            for name in self.tables
        ]
        self.start(*streams, self.target).awaitTermination()

    def deliver_and_crash(self, *rows_per_table):
        """Write a batch and crash after each table commit, so every restart replays the batch."""
        original_publish = StoredTable.publish
        published_paths = set()

        def publish_then_fail(table, snapshot):
            original_publish(table, snapshot)
            assert table.path not in published_paths
            published_paths.add(table.path)
            raise OSError("lost before the checkpoint")

        self.drop_off(*rows_per_table)
        with pytest.MonkeyPatch.context() as patch:
            patch.setattr(StoredTable, "publish", publish_then_fail)
            while self.target not in published_paths:
                with pytest.raises(
                    StreamingQueryException, match="lost before the checkpoint"
                ):
                    self.catch_up()
        self.catch_up()

    def stored(self):
        return values(StoredTable(self.spark, self.target).read())


def make_log_entry(log_id, pack_id, created_at, description="Shipped", user_id=1):
    fields = {
        "product_id": pack_id,
        "wr_created": created_at,
        "description": description,
        "user_id": user_id,
    }
    return {"id": log_id, **fields}


def make_march_datetime(day, hour=0):
    return datetime(2024, 3, day, hour)


@pytest.mark.parametrize("build", [packs.pack_arrivals, purchase_material_products])
def test_streamed_packs_match_full_refresh(spark, extracts, tmp_path, build):
    tables = generate_messy_tables(seed=3)
    src = ParquetExtracts(spark, extracts(**tables))

    def start_stream(products_df, target):
        return packs.load_pack_table(products_df, lambda: src, target, build)

    harness = StreamHarness(spark, tmp_path, start_stream, "product")
    harness.deliver(tables["product"][700:])
    harness.deliver_and_crash(tables["product"][:700])
    assert_same_rows(
        StoredTable(spark, harness.target).read().toArrow(), build(src).toArrow()
    )


def test_supplier_metrics_count_each_pack_once(spark, extracts, tmp_path):
    source_dir = extracts(
        **make_single_supplier_tables(),
        contract_delivery=[make_line(1, due=make_march_datetime(5))],
        purchase_waybill=[
            {"id": 1, "sentdate": make_march_datetime(15)},
            {"id": 2, "sentdate": make_march_datetime(3)},
        ],
    )
    src = ParquetExtracts(spark, source_dir)

    def start_stream(products_df, target):
        return packs.track_supplier_punctuality(products_df, lambda: src, target)

    harness = StreamHarness(spark, tmp_path, start_stream, "product")
    harness.deliver([make_pack(1, purchase_waybill_id=1), make_pack(2)])
    harness.deliver_and_crash(
        [make_pack(3, purchase_waybill_id=2), make_pack(4, purchase_waybill_id=2)]
    )
    assert harness.stored() == [(4, 3, 2, 2.0, 10, make_march_datetime(15), 6)]


@pytest.fixture
def landings(spark, extracts, configure):
    """Return extracts from before and after pack 2's piece and pack 3's waybill arrive.

    Automatic broadcast joins are disabled.
    """
    configure({"spark.sql.autoBroadcastJoinThreshold": "-1"})
    tables = {
        **make_single_supplier_tables(),
        "contract_delivery": [make_line(1, due=make_march_datetime(5))],
        "product": LATE_PACKS,
    }
    waybills = [
        {"id": 1, "sentdate": make_march_datetime(4)},
        {"id": 2, "sentdate": make_march_datetime(9)},
    ]
    pieces = [piece(1), piece(3), piece(4), piece(2)]
    before_dir = extracts(
        **tables, purchase_waybill=waybills[:1], product_piece=pieces[:3]
    )
    after_dir = extracts(**tables, purchase_waybill=waybills, product_piece=pieces)
    return [ParquetExtracts(spark, before_dir), ParquetExtracts(spark, after_dir)]


def run_stream_over_batches(spark, base_dir, sources_by_batch, stream_fn):
    def start_stream(products_df, target):
        return stream_fn(
            products_df, lambda: sources_by_batch[harness.deliveries - 1], target
        )

    harness = StreamHarness(spark, base_dir, start_stream, "product")
    harness.deliver(LATE_PACKS[:3])
    harness.deliver_and_crash(LATE_PACKS[3:])
    return harness.stored()


def test_pack_table_includes_late_arriving_piece_and_waybill(spark, tmp_path, landings):
    stored_rows = run_stream_over_batches(
        spark, tmp_path, landings, packs.load_pack_table
    )
    assert stored_rows == values(packs.pack_arrivals(landings[1]))
    assert [(row[0], row[5]) for row in stored_rows] == [
        (1, -1),
        (2, -1),
        (3, 4),
        (4, -1),
    ]


def test_supplier_metrics_include_late_arriving_waybill(spark, tmp_path, landings):
    stored_rows = run_stream_over_batches(
        spark, tmp_path, landings, packs.track_supplier_punctuality
    )
    assert stored_rows == [(4, 4, 3, 0.25, 4, make_march_datetime(9), 1)]


def test_pack_is_visible_immediately_and_matched_when_waybill_arrives(spark, tmp_path):
    def make_booked_pack(pack_id, waybill_id, created_at):
        return make_pack(pack_id, purchase_waybill_id=waybill_id, wr_created=created_at)

    def read_matches():
        receipts_df = receipts.read_receipts(spark, harness.target)
        return values(receipts_df, "product_id", "matched", "arrived_at")

    harness = StreamHarness(
        spark, tmp_path, receipts.match_receipts, "product", "purchase_waybill"
    )
    harness.deliver(
        [
            make_booked_pack(1, 1, make_march_datetime(17)),
            make_booked_pack(2, 1, "2024-03-17 00:00:01"),
            make_booked_pack(9, 1, None),
        ],
        [{"id": 2, "arrival_date": make_march_datetime(10)}, {"id": 3}],
    )
    assert read_matches() == [(1, False, None), (2, False, None)]

    harness.deliver_and_crash(
        [
            make_booked_pack(3, 2, make_march_datetime(9)),
            make_booked_pack(4, 2, make_march_datetime(8, 23)),
            make_booked_pack(5, 3, make_march_datetime(9)),
        ],
        [{"id": 1, "sentdate": make_march_datetime(10)}],
    )
    assert read_matches() == [
        (1, True, make_march_datetime(10)),
        (2, False, None),
        (3, True, make_march_datetime(10)),
        (4, False, None),
        (5, False, None),
    ]


def test_late_entry_is_counted_but_does_not_overwrite_newer_entry(spark, tmp_path):
    harness = StreamHarness(spark, tmp_path, log.track_latest_entries, "product_log")
    harness.deliver(
        [
            make_log_entry(1, 1, make_march_datetime(9)),
            make_log_entry(2, 2, make_march_datetime(9)),
            make_log_entry(3, None, make_march_datetime(9)),
        ]
    )
    harness.deliver_and_crash(
        [
            make_log_entry(4, 1, make_march_datetime(1), "Reserved"),
            make_log_entry(5, 1, None),
            make_log_entry(6, 2, make_march_datetime(9), None, None),
        ]
    )
    harness.deliver([make_log_entry(7, 1, make_march_datetime(2))])
    assert harness.stored() == [
        (1, 1, "Shipped", 1, make_march_datetime(9), 4),
        (2, 6, None, None, make_march_datetime(9), 2),
    ]


def test_resent_entries_are_deduplicated_regardless_of_lateness(spark, tmp_path):
    harness = StreamHarness(spark, tmp_path, log.track_user_activity, "product_log")
    harness.deliver(
        [
            make_log_entry(1, 1, make_march_datetime(1, 9)),
            make_log_entry(2, None, make_march_datetime(1, 9), None, None),
        ]
    )
    harness.deliver_and_crash(
        [make_log_entry(3, 1, make_march_datetime(30)), make_log_entry(4, 1, None)]
    )
    duplicate_entries = [
        make_log_entry(5, 1, make_march_datetime(1, 9)),
        make_log_entry(6, None, make_march_datetime(1, 9), None, None),
    ]
    harness.deliver(
        [*duplicate_entries, make_log_entry(7, 1, make_march_datetime(1, 7))]
    )
    assert harness.stored() == [
        (
            date(2024, 3, 1),
            None,
            1,
            make_march_datetime(1, 9),
            make_march_datetime(1, 9),
        ),
        (date(2024, 3, 1), 1, 2, make_march_datetime(1, 7), make_march_datetime(1, 9)),
        (date(2024, 3, 30), 1, 1, make_march_datetime(30), make_march_datetime(30)),
    ]
