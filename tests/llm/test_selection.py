"""Tests for filtering documents by their deduplication results."""

import pytest

from packyard.llm import selection
from packyard.llm.exact_dedup import exact_duplicates
from packyard.llm.selection import TEXT_HASH_SQL, filter_kept_documents
from packyard.llm.simhash import near_duplicate_groups
from tests.llm.corpus import make_documents_df, sort_rows
from tests.support import values

SCHEMA = "doc_id long, text string"


@pytest.mark.parametrize("find_copies", [exact_duplicates, near_duplicate_groups])
def test_drops_duplicate_that_shares_id_with_retained_row(spark, find_copies):
    originals = [(1, "birch and oak"), (2, "pine or spruce"), (None, "larch for decks")]
    duplicates = [(2, "birch and oak"), (None, "pine or spruce"), (1, "birch and oak")]
    documents = spark.createDataFrame(originals + duplicates, SCHEMA)
    retained_rows = values(filter_kept_documents(documents, find_copies(documents)))
    assert len(retained_rows) == 3 and set(retained_rows) == set(originals)


@pytest.mark.parametrize("find_copies", [exact_duplicates, near_duplicate_groups])
def test_keeps_one_row_when_duplicates_tie_on_id_and_length(spark, find_copies):
    rows = [(7, "ash  and elm"), (7, "ash and  elm"), (None, None), (None, "")]
    documents = spark.createDataFrame(rows, SCHEMA)
    assert values(
        filter_kept_documents(documents, find_copies(documents)), "doc_id"
    ) == [(None,), (7,)]


@pytest.mark.parametrize("bitmap_words", [1, 4, selection.BITMAP_WORDS])
def test_result_is_independent_of_bitmap_saturation(
    spark, configure, monkeypatch, bitmap_words
):
    configure({"spark.sql.autoBroadcastJoinThreshold": "-1"})
    monkeypatch.setattr(selection, "BITMAP_WORDS", bitmap_words)
    rows = [(doc_id, f"text {doc_id}") for doc_id in range(600)]
    documents = make_documents_df(spark, rows + [rows[0], rows[1]] * 150)
    dedup_results = documents.selectExpr(
        "doc_id", f"{TEXT_HASH_SQL} text_hash", "doc_id % 3 > 0 AS kept"
    )
    expected = make_documents_df(spark, [row for row in rows if row[0] % 3])
    assert sort_rows(
        filter_kept_documents(documents, dedup_results).collect()
    ) == sort_rows(expected.collect())
