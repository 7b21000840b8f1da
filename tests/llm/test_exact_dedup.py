"""Tests for fuse filters, and for exact deduplication against a pure-Python reference."""

import hashlib
import re
from collections import defaultdict

import numpy as np
import pytest

from packyard.llm import exact_dedup, queries, selection
from packyard.llm.exact_dedup import (
    Snapshot,
    exact_duplicates,
    find_duplicates,
    write_snapshot,
)
from packyard.llm.fuse_filter import FuseFilter
from packyard.sql import load_sql
from tests.llm.corpus import (
    make_edge_case_rows,
    make_documents_df,
    sort_rows,
    generate_text,
    run_corpus_sql,
)
from tests.support import assert_same_rows, get_sample_dir, values

LONG_TEXT = generate_text(0, 200_000)
ROWS = make_edge_case_rows(
    [
        *[
            LONG_TEXT,
            LONG_TEXT.replace(" ", "\t"),
            f"{LONG_TEXT}!",
            "a b",
            "ab\n\n",
            " ab ",
            "A b",
            "a\u00a0b",
        ],
        *["é  x", "é x", "arowwithoutanid", "a row without an id"],
        *(generate_text(seed % 70, 20) + " " * (seed % 3) for seed in range(100)),
        *["a third of all rows"] * 60,
    ]
)


def brute_force_dedup(rows):
    groups = defaultdict(list)
    for doc_id, text in rows:
        normalized_text = re.sub(r"[\x20\x09-\x0D]", "", text or "")
        groups[normalized_text].append((-len(text or ""), doc_id is None, doc_id))
    for normalized_text, members in groups.items():
        canonical, digest = (
            min(members),
            hashlib.sha256(normalized_text.encode()).hexdigest(),
        )
        yield from (
            (member[2], canonical[2], len(members), member == canonical, digest)
            for member in members
        )


@pytest.mark.parametrize("count", [0, 1, 2, 3, 10, 100, 11_500, 300_000])
def test_fuse_filter_has_no_false_negatives_and_few_false_positives(count):
    keys = np.random.default_rng(count).integers(0, 2**60, count + 100_000)
    members = np.concatenate([keys[:count], keys[: count // 2]])
    fuse_filter = FuseFilter.of(members)
    assert fuse_filter.may_contain(members).all() and fuse_filter == FuseFilter.of(
        members[::-1]
    )
    assert fuse_filter.may_contain(keys[count:]).mean() < 1.3 / 256
    assert count < 100_000 or 8 * len(fuse_filter.fingerprints) < 9.6 * count


@pytest.mark.parametrize("batches", [1, 3])
def test_dedup_matches_brute_force_for_any_batch_count(spark, configure, batches):
    configure({"spark.sql.autoBroadcastJoinThreshold": "-1"})
    result = exact_duplicates(make_documents_df(spark, ROWS), batches)
    assert sort_rows(result.drop("text_hash").collect()) == sort_rows(
        brute_force_dedup(ROWS)
    )


def test_dedup_compares_content_when_keys_collide_and_bitmap_is_saturated(
    spark, monkeypatch
):
    monkeypatch.setattr(exact_dedup, "KEY_HEX_DIGITS", 1)
    monkeypatch.setattr(selection, "BITMAP_WORDS", 1)
    result = exact_duplicates(make_documents_df(spark, ROWS))
    assert sort_rows(result.drop("text_hash").collect()) == sort_rows(
        brute_force_dedup(ROWS)
    )


def test_deduplicates_new_batch_against_reloaded_snapshot(spark, tmp_path, monkeypatch):
    monkeypatch.setattr(exact_dedup, "KEYS_PER_TASK", 20)
    old_documents = make_documents_df(
        spark, [(1, "stays"), (2, "loses"), (3, "alone"), (4, "two"), (5, "two")]
    )
    unique_rows = [(n, f"text {n}") for n in range(100, 600)]
    new_documents = make_documents_df(
        spark, [(11, "stays"), (12, "lo ses"), (13, "new"), (14, "new"), *unique_rows]
    )
    write_snapshot(old_documents, str(tmp_path / "old"))

    old_snapshot = Snapshot(old_documents, str(tmp_path / "old"))
    new_snapshot = write_snapshot(new_documents, str(tmp_path / "new"))
    assert 2 <= old_snapshot.screen(new_snapshot).count() < 12
    result = find_duplicates([new_snapshot], [old_snapshot]).filter(
        "doc_id < 100 OR NOT kept"
    )
    assert values(result, "doc_id", "keep_id", "group_size") == [
        (1, 1, 2),
        (2, 12, 2),
        (11, 1, 2),
        (12, 12, 2),
        (13, 13, 2),
        (14, 13, 2),
    ]


def test_empty_input_returns_no_rows(spark):
    assert exact_duplicates(make_documents_df(spark, [])).collect() == []


def test_query_matches_reference_sql(spark):
    source_dir = get_sample_dir("sf0.01")
    expected = run_corpus_sql(load_sql("exact_duplicate_groups"), source_dir)
    assert_same_rows(
        queries.exact_duplicate_groups(spark, source_dir).toArrow(), expected
    )
