"""Tests for benchmark decontamination against a brute-force n-gram search."""

import random
import re

import numpy as np
import pytest

from packyard.llm import queries
from packyard.llm.decontamination import find_contamination
from packyard.llm.wu_manber import WuManber
from packyard.sql import load_sql
from tests.llm.corpus import (
    make_edge_case_rows,
    make_documents_df,
    sort_rows,
    generate_text,
    run_corpus_sql,
)
from tests.support import assert_same_rows, get_query_plan, get_sample_dir


def make_benchmark_df(spark, items):
    return spark.createDataFrame(items, "item_id long, text string").selectExpr(
        "*", "0 AS doc_id"
    )


def split_words(text):
    return re.findall(
        rb"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+", (text or "").encode().lower()
    )


def brute_force_contamination(rows, items, ngram_size):
    ngram_index = {}
    for item_id, text in items:
        words = split_words(text)
        for start in range(max(len(words) - ngram_size, 0) + 1 if words else 0):
            ngram_index.setdefault(tuple(words[start : start + ngram_size]), set()).add(
                item_id
            )
    for doc_id, text in rows:
        words = split_words(text)
        matched_positions = set()
        matched_ids = set()
        for length in set(map(len, ngram_index)):
            for start in range(len(words) - length + 1):
                if item_ids := ngram_index.get(tuple(words[start : start + length])):
                    matched_positions.update(range(start, start + length))
                    matched_ids |= item_ids
        yield doc_id, len(words), len(matched_positions), bool(
            matched_positions
        ), sorted(map(str, matched_ids - {None}))


@pytest.mark.parametrize("length", [1, 2, 3, 5, 10])
@pytest.mark.parametrize("symbols", [2, 6, 300])
def test_search_finds_every_occurrence(length, symbols):
    text = np.random.default_rng(length).integers(0, symbols, 3000)
    patterns = np.unique(
        [text[n : n + length] for n in [*range(0, 2900, 127), 3000 - length]], axis=0
    )
    pattern_ids = {tuple(pattern): n for n, pattern in enumerate(patterns)}
    windows = ((n, tuple(text[n : n + length])) for n in range(3000))
    expected = [
        (start, pattern_ids[window])
        for start, window in windows
        if window in pattern_ids
    ]
    assert sorted(zip(*WuManber(patterns).search(text))) == expected


@pytest.mark.parametrize("block_bytes", [4 << 20, 900])
def test_contamination_matches_brute_force_for_any_block_size(spark, block_bytes):
    rng = random.Random(3)
    texts = [generate_text(seed, 30) for seed in range(12)]
    items = [
        *enumerate(texts),
        (20, texts[0]),
        (2, texts[2]),
        (None, generate_text(40, 15)),
    ]
    items += [(30, "JOHN'S they"), (31, None), (32, "?!"), (33, "漢字かな")]

    def make_contaminated_text(seed):
        passages = [
            rng.choice(items[:15])[1].split()[rng.randrange(9) :] for _ in range(3)
        ]
        excerpts = [" ".join(words[: rng.randrange(8, 25)]) for words in passages]
        return f"{generate_text(seed, 20)} {excerpts[0].upper()} {excerpts[1]} -- {generate_text(-seed, 3)} {excerpts[2]}"

    rows = make_edge_case_rows(
        [
            *map(make_contaminated_text, range(100, 160)),
            f"{generate_text(99, 250_000)} {texts[7]}",
        ]
    )
    result = find_contamination(
        make_documents_df(spark, rows), make_benchmark_df(spark, items), 10, block_bytes
    )
    assert sort_rows(result.drop("spans").collect()) == sort_rows(
        brute_force_contamination(rows, items, 10)
    )


@pytest.mark.parametrize("block_bytes", [4 << 20, 1])
def test_spans_merge_overlapping_ngrams_within_document_boundaries(spark, block_bytes):
    items = [(10, "b c d"), (9, "c d e"), (8, "x y z"), (7, "d")]
    rows = [(1, "é, B c-d E f x y"), (2, "z d")]
    documents = make_documents_df(spark, rows).coalesce(1)
    result = find_contamination(
        documents, make_benchmark_df(spark, items), 3, block_bytes, True
    )
    first, second = result.orderBy("doc_id").collect()
    assert (first.item_ids, sort_rows(first.spans)) == (
        ["10", "7", "9"],
        [(3, 10, 1, 5)],
    )
    assert (second.item_ids, sort_rows(second.spans)) == (["7"], [(2, 3, 1, 2)])
    assert first.document == documents.first()


def test_handles_empty_tables(spark):
    documents = make_documents_df(spark, [(1, "some words")])
    items = [(1, "some words")]
    result = find_contamination(documents, make_benchmark_df(spark, []))
    assert sort_rows(result.collect()) == [(1, 2, 0, False, [], [])]
    assert (
        find_contamination(
            make_documents_df(spark, []), make_benchmark_df(spark, items)
        ).collect()
        == []
    )


def test_query_matches_reference_sql_without_shuffle(spark):
    source_dir = get_sample_dir("sf0.01")
    result = queries.benchmark_contamination(spark, source_dir)
    assert_same_rows(
        result.toArrow(),
        run_corpus_sql(load_sql("benchmark_contamination"), source_dir),
    )
    assert not result.filter(
        "contaminated"
    ).isEmpty() and "Exchange" not in get_query_plan(result)
