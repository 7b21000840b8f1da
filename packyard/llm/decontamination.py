"""Detect benchmark contamination in documents using word-level Wu-Manber search.

A word is a run of ASCII letters, digits and non-ASCII characters. Matching is case-insensitive for
ASCII only. The patterns are the word n-grams of the benchmark items. They are broadcast and each
corpus partition is scanned in place, so the search never shuffles document text or n-grams.
"""

from collections import defaultdict
from collections.abc import Iterator, Sequence
from functools import reduce

import numpy as np
from numpy.lib.stride_tricks import sliding_window_view
from pyspark.sql import DataFrame, Row
from pyspark.sql.functions import array_sort, collect_list, expr, flatten
from xxhash import xxh3_64_intdigest

from packyard.llm.tasks import Columns, map_texts, broadcast_model
from packyard.llm.texts import (
    NOT_ALPHANUMERIC,
    Texts,
    Words,
    expand_ranges,
    lengths_to_offsets,
    find_true_runs,
)
from packyard.llm.wu_manber import WuManber
from packyard.operators.joins import null_safe_join

SPANS_TYPE = "array<struct<start: long, end: long, first_word: long, end_word: long>>"
_SCAN_SCHEMA = (
    f"text_hash long, n_words long, item_ids array<string>, spans {SPANS_TYPE}"
)

# Sort the spans in ascending order and merge those that overlap or are adjacent.
_MERGE_SPANS_SQL = f"""
    aggregate(array_sort(spans), CAST(array() AS {SPANS_TYPE}), (done, span) -> CASE
        WHEN size(done) = 0 OR element_at(done, -1).end_word < span.first_word
            THEN array_append(done, span)
        WHEN element_at(done, -1).end_word >= span.end_word THEN done
        ELSE array_append(slice(done, 1, size(done) - 1), named_struct(
            'start', element_at(done, -1).start, 'end', span.end,
            'first_word', element_at(done, -1).first_word, 'end_word', span.end_word))
    END)
"""


def find_contamination(
    documents: DataFrame,
    benchmark: DataFrame,
    window_words: int = 10,
    block_bytes: int = 4 << 20,
    with_document: bool = False,
) -> DataFrame:
    """Find the words in each document that are covered by a benchmark n-gram.

    `benchmark` must have `item_id` and `text`. A non-empty item shorter than `window_words` words
    is treated as a single n-gram. Returns `doc_id`, `n_words`, `n_hit`, `contaminated`, the matched
    `item_ids` (as sorted strings) and the matched `spans` as character and word offsets.
    `with_document` adds the input row as `document`.

    Each broadcast holds at most `block_bytes` of benchmark text, or a single oversized item. A
    larger benchmark requires one corpus scan per block and produces the same result.

    Null text has no words, and texts are never truncated. Items with a null id still match but are
    omitted from `item_ids`; duplicate items count once. Every input row produces a result,
    including duplicates and rows with a null id. Other columns are ignored, and an empty benchmark
    flags no documents.
    """
    if window_words < 1:
        raise ValueError("a window needs at least one word")

    def scan_block(items: Sequence[Row], include_document: bool) -> DataFrame:
        broadcast_index = broadcast_model(
            documents.sparkSession, BenchmarkIndex(items, window_words)
        )
        return map_texts(
            documents,
            lambda texts: broadcast_index.value.scan(texts),
            _SCAN_SCHEMA,
            with_document=include_document,
        )

    blocks = _iter_benchmark_blocks(benchmark, block_bytes)
    hits_df = scan_block(next(blocks), with_document)
    if extra_hit_dfs := [
        scan_block(items, False).filter("size(spans) > 0") for items in blocks
    ]:
        hits_df = _merge_hits(hits_df, reduce(DataFrame.union, extra_hit_dfs))
    return hits_df.selectExpr(
        "doc_id",
        "n_words",
        "aggregate(spans, 0L, (words, span) -> words + span.end_word - span.first_word) AS n_hit",
        "size(spans) > 0 AS contaminated",
        "item_ids",
        "spans",
        *(["document"] if with_document else []),
    )


class BenchmarkIndex:
    """N-gram index over benchmark items. Each pattern length has its own matcher, because the
    shortest pattern limits the Wu-Manber shift distance.
    """

    def __init__(self, items: Sequence[Row], window_words: int):
        words = Words(Texts.of([item.text for item in items]), NOT_ALPHANUMERIC)
        self._item_ids = [item.item_id for item in items]
        self._vocabulary = words.lowered.unique()
        word_ids = words.ids_in(self._vocabulary)
        lengths = np.minimum(words.counts, window_words)

        self._searches = []
        for length in np.unique(lengths[lengths > 0]):
            item_indices = np.flatnonzero(lengths == length)
            ngram_counts = words.counts[item_indices] - length + 1
            starts = expand_ranges(words.bounds[item_indices], ngram_counts)
            ngrams = sliding_window_view(word_ids, length)[starts]
            patterns, pattern_ids = np.unique(ngrams, axis=0, return_inverse=True)
            postings = words.owners[starts][np.argsort(pattern_ids)]
            self._searches.append(
                (
                    WuManber(patterns),
                    postings,
                    lengths_to_offsets(np.bincount(pattern_ids)),
                )
            )

    def scan(self, texts: Texts) -> Columns:
        """Return each text's hash, word count, matched item ids and matched spans."""
        words = Words(texts, NOT_ALPHANUMERIC)
        word_ids = words.ids_in(self._vocabulary)
        is_hit = np.zeros(len(words), bool)
        items_by_text = defaultdict(set)
        for matcher, postings, offsets in self._searches:
            starts, pattern_ids = matcher.search(word_ids)
            text_indices = np.searchsorted(words.bounds, starts, "right") - 1
            within_text = starts + matcher.length <= words.bounds[text_indices + 1]
            for shift in range(matcher.length):
                is_hit[starts[within_text] + shift] = True
            for text_idx, pattern_id in set(
                zip(
                    text_indices[within_text].tolist(),
                    pattern_ids[within_text].tolist(),
                )
            ):
                items_by_text[text_idx].update(
                    postings[offsets[pattern_id] : offsets[pattern_id + 1]].tolist()
                )

        item_ids = [[]] * len(texts)
        spans = [[]] * len(texts)
        for text_idx, item_indices in items_by_text.items():
            item_ids[text_idx] = sorted(
                {self._item_ids[item_idx] for item_idx in item_indices} - {None}
            )
            start, end = words.bounds[text_idx : text_idx + 2]
            run_starts, run_ends = find_true_runs(is_hit[start:end])
            char_spans = texts.code_points_before(
                text_idx, words.byte_spans(start + run_starts, start + run_ends)
            )
            spans[text_idx] = list(
                map(tuple, np.column_stack([char_spans, run_starts, run_ends]).tolist())
            )
        hashes = np.fromiter(map(xxh3_64_intdigest, texts.as_bytes()), np.uint64)
        return hashes.view(np.int64), words.counts, item_ids, spans


def _iter_benchmark_blocks(
    benchmark: DataFrame, block_bytes: int
) -> Iterator[list[Row]]:
    """Yield benchmark items in one or more blocks, holding only one block in memory at a time."""
    items = benchmark.selectExpr("string(item_id) AS item_id", "string(text) AS text")
    block, size = [], 0
    for item in items.filter("text <> ''").toLocalIterator():
        item_bytes = len(item.text.encode())
        if block and size + item_bytes > block_bytes:
            yield block
            block, size = [], 0
        block.append(item)
        size += item_bytes
    yield block


def _merge_hits(hits_df: DataFrame, extra_hits_df: DataFrame) -> DataFrame:
    """Merge in the hits from additional blocks, which have at most one row per document each."""
    join_keys = ["doc_id", "text_hash"]
    array_cols = ["item_ids", "spans"]
    aggregated_df = (
        extra_hits_df.distinct()
        .groupBy(*join_keys)
        .agg(
            *(flatten(collect_list(name)).alias(f"more_{name}") for name in array_cols)
        )
    )
    merged_cols = {
        name: expr(f"coalesce(array_union({name}, more_{name}), {name})")
        for name in array_cols
    }
    return (
        null_safe_join(hits_df, aggregated_df, join_keys, "left")
        .withColumns(merged_cols)
        .withColumns(
            {"item_ids": array_sort("item_ids"), "spans": expr(_MERGE_SPANS_SQL)}
        )
    )
