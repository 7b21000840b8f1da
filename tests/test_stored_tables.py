"""Tests for stored table publishing, merges and storage layout."""

from datetime import datetime
from pathlib import Path
from types import SimpleNamespace
from urllib.parse import urlparse

import pyarrow.parquet as pq
import pytest
from packyard.sources import tables
from packyard.sources.folders import held, create_scratch_folder, get_shared_root
from packyard.sources.layout import Layout
from packyard.sources.tables import StoredTable, TableNotFound
from tests.support import get_query_plan, make_literal_df, values

DATED_LAYOUT = Layout(partition_by=("status",), dated_by="at", sort_by=("id",))


@pytest.fixture
def table(spark, tmp_path):
    return StoredTable(spark, tmp_path / "data" / "a table", Layout(sort_by=("id",)))


def test_reading_missing_table_raises_table_not_found(table):
    assert not table.exists()
    with pytest.raises(TableNotFound):
        table.read()


def test_staged_rows_are_hidden_until_published_and_readers_keep_their_snapshot(
    spark, table
):
    table.overwrite(make_literal_df(spark, "id", "1"))
    original_df = table.read()
    staged_snapshot = table.stage(make_literal_df(spark, "id, note", "2, 'new column'"))
    assert values(table.read()) == [(1,)]
    table.publish(staged_snapshot)
    assert (values(table.read()), values(original_df)) == ([(2, "new column")], [(1,)])


def test_publish_rejects_stale_snapshot_after_concurrent_write(spark, table):
    stale_snapshot = table.stage(make_literal_df(spark, "id", "1"))
    table.overwrite(make_literal_df(spark, "id", "2"))
    with pytest.raises(FileExistsError):
        table.publish(stale_snapshot)
    assert values(table.read()) == [(2,)]
    assert table.unused_folders() == [f"{table.path}/data/{stale_snapshot.load}"]


def test_layout_preserves_values_and_column_order(spark, tmp_path):
    df = make_literal_df(
        spark,
        "status, id, at",
        "'a b/c', 1, TIMESTAMP_NTZ '2025-05-31 23:59:59.999999'",
        "'007', 2, TIMESTAMP_NTZ '2025-06-01'",
        "NULL, 3, NULL",
    )
    table = StoredTable(spark, tmp_path, DATED_LAYOUT)
    table.overwrite(df)
    table.upsert(df.filter("id = 2"), ["id"])
    assert table.read().dtypes == df.dtypes
    assert values(table.read()) == values(df)
    assert values(
        table.read_between(datetime(2025, 5, 1), datetime(2025, 6, 1)), "id"
    ) == [(1,)]

    table.overwrite(df.filter("false"))
    assert (table.read().dtypes, table.read().count()) == (df.dtypes, 0)


def test_sparse_upserts_write_only_changed_rows_and_keep_plan_size_constant(
    spark, table
):
    def count_rows_on_disk():
        return sum(
            pq.read_metadata(file).num_rows
            for file in Path(table.path).rglob("*.parquet")
        )

    table.overwrite(spark.range(200_000).selectExpr("id", "-1L AS merge"))
    plan_sizes = set()
    for merge_index in range(20):
        row_count_before = count_rows_on_disk()
        table.upsert(
            spark.range(merge_index % 2, 200_001, 1000).selectExpr(
                "id", f"{merge_index} merge"
            ),
            ["id"],
        )
        assert count_rows_on_disk() - row_count_before <= 2 * 201
        plan_sizes.add(len(get_query_plan(table.read()).splitlines()))
    expected = [(-1, 199_600), (18, 201), (19, 200)]
    assert (
        len(plan_sizes) == 1
        and values(table.read().groupBy("merge").count()) == expected
    )
    assert table.unused_folders(keep_versions=1) == []

    table.compact()
    assert "Join" not in get_query_plan(table.read())
    assert values(table.read().groupBy("merge").count()) == expected


def test_deletes_appends_and_upserts_on_different_keys_apply_in_order(spark, table):
    table.overwrite(make_literal_df(spark, "id, note", "1, 'a'", "2, 'b'", "3, 'c'"))
    table.merge(
        make_literal_df(spark, "id", "1", "2"),
        lambda existing_df: existing_df.filter("false"),
    )
    table.append(make_literal_df(spark, "id, note", "2, 'back'"))
    table.upsert(make_literal_df(spark, "id, note", "4, 'c'"), ["note"])
    assert values(table.read()) == [(2, "back"), (4, "c")]


def test_merge_is_idempotent_per_batch_and_matches_null_keys(spark, table):
    table.create_if_missing("id int, amount bigint")
    table.upsert(
        make_literal_df(spark, "id, amount", "1, 1", "NULL, 1"), ["id"], batch_id=0
    )
    for _ in range(2):
        table.merge(
            make_literal_df(spark, "id", "int(NULL)"),
            lambda existing_df: existing_df.selectExpr("id", "amount + 1 AS amount"),
            batch_id=1,
        )
    assert values(table.read()) == [(None, 2), (1, 1)]


def test_compaction_preserves_rows_and_last_batch_id(spark, table):
    table.create_if_missing("id bigint")
    for batch_id in range(3):
        table.append(make_literal_df(spark, "id", str(batch_id)), batch_id)
    table.compact()
    table.append(make_literal_df(spark, "id", "2"), batch_id=2)
    assert values(table.read()) == [(0,), (1,), (2,)]
    assert (
        len(table.read().inputFiles()),
        len(table.unused_folders(keep_versions=1)),
    ) == (1, 3)


def test_auto_compacts_when_changes_exceed_base_load_size(spark, table, monkeypatch):
    monkeypatch.setattr(tables, "WEIGH_EVERY", 2)
    table.create_if_missing("id int, batch int")
    pending_change_counts = []
    for batch_id in [0, 1, 2, 3, 3]:
        table.upsert(
            make_literal_df(spark, "id, batch", f"{batch_id % 3}, {batch_id}"),
            ["id"],
            batch_id,
        )
        pending_change_counts.append(len(table.current().changes))
    assert pending_change_counts == [1, 0, 1, 0, 0]
    assert values(table.read()) == [(0, 3), (1, 1), (2, 2)]


def test_small_changes_to_large_table_defer_compaction_until_max_changes(
    spark, table, monkeypatch
):
    monkeypatch.setattr(tables, "WEIGH_EVERY", 2)
    monkeypatch.setattr(tables, "MAX_CHANGES", 4)
    table.overwrite(spark.range(100_000))
    pending_change_counts = []
    for new_id in range(100_000, 100_004):
        table.append(spark.range(new_id, new_id + 1))
        pending_change_counts.append(len(table.current().changes))
    assert pending_change_counts == [1, 2, 3, 0]
    assert table.read().count() == table.read().distinct().count() == 100_004


def test_scratch_data_uses_checkpoint_dir_and_materialized_rows_are_cleaned_up(spark):
    assert create_scratch_folder(spark, "x").startswith(
        spark.conf.get("spark.checkpoint.dir")
    )
    with held(spark.range(3)) as df:
        file = Path(urlparse(df.inputFiles()[0]).path)
        assert df.count() == 3 and file.exists()
    assert not file.exists()


def test_get_shared_root_raises_on_cluster_without_checkpoint_dir():
    spark_context = SimpleNamespace(master="yarn", getCheckpointDir=lambda: None)
    with pytest.raises(RuntimeError, match="spark.checkpoint.dir"):
        get_shared_root(SimpleNamespace(sparkContext=spark_context, conf={}))
