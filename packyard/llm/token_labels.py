"""Weak supervision for the span tagger: derive word-level labels from document-level labels.

A cue (a word or stem) is considered toxic if it occurs mostly in toxic documents, and in more of
them than expected by chance. Its occurrences in toxic documents are labelled toxic. All other
words, and its own occurrences in clean documents, are labelled clean. Passages around harmless
words that share a stem with a toxic word are also extracted, as hard negatives for the tagger.
"""

import math
from collections.abc import Callable, Iterator
from functools import partial

import numpy as np
import pyarrow as pa
from pyspark import Broadcast
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import broadcast, collect_list, count, expr, pmod, xxhash64

from packyard.llm.sampling import labelled_sample
from packyard.llm.tasks import (
    Columns,
    map_batches,
    map_texts,
    broadcast_model,
    iter_text_slices,
)
from packyard.llm.texts import WHITE_SPACE, Texts, Words
from packyard.llm.toxicity import SpanTagger, Tokens, calibrate, fit_span_tagger
from packyard.operators.joins import null_safe_join
from packyard.sources.folders import materialize

CONTEXT_WORDS = 5
_SKETCH_SIZE = 16

# A cue is significant if its E-value is below this. The E-value is the number of cues with the same
# document frequency that are expected to occur in at least as many toxic documents by chance.
_SIGNIFICANCE_LEVEL = 0.005

# Generic clean passages are spread over this many strata, to weigh as much as that many cues.
_NUM_CLEAN_PASSAGE_BUCKETS = 64


def fit_from_document_labels(
    documents: DataFrame,
    labels: DataFrame,
    sample_size: int = 10_000,
    max_passages: int = 6_000,
) -> SpanTagger:
    """Fit and calibrate a tagger on at most `sample_size` documents and `max_passages` passages.

    `labels` has `doc_id` and `label` (1 for toxic). Null and conflicting labels are dropped.
    """
    labelled = materialize(labelled_sample(documents, labels, sample_size), "labelled")
    sample = _drop_near_duplicates(labelled)
    return calibrate(
        fit_span_tagger(label_passages(sample, max_passages), max_passages), sample
    )


def label_passages(
    sample: DataFrame,
    max_passages: int,
    min_precision: float = 0.6,
    max_e_value: float = 0.5,
) -> DataFrame:
    """Extract up to `max_passages` rows of `text` and toxic `spans` from `text` and `label` rows.

    A cue is toxic if at least `min_precision` of its documents are toxic, and if fewer than
    `max_e_value` cues with the same document frequency are expected to score as high by chance.
    Unless it is significant, it must also occur in a toxic document that has no significant cue.
    Sampling is stratified by cue, so that frequent cues do not crowd out rare ones.
    """
    toxic_cues = _select_toxic_cues(sample, min_precision, max_e_value)
    cues = broadcast_model(
        sample.sparkSession, (toxic_cues, _find_related_cues(sample, toxic_cues))
    )
    schema = "kind long, text string, spans array<struct<start: long, end: long>>"
    passages = map_batches(sample, partial(_extract_passages, cues), schema)
    distinct_passages = materialize(passages.distinct(), "passages")
    # Approximate the rank in a stratum as hash modulo stratum size, so no task sorts a whole one.
    with_counts = null_safe_join(
        distinct_passages, distinct_passages.groupBy("kind").count(), ["kind"]
    )
    passage_hash = xxhash64("text", "spans")
    selected = with_counts.orderBy(pmod(passage_hash, "count"), passage_hash).limit(
        max_passages
    )
    return materialize(selected.select("text", "spans"), "passages")


def _drop_near_duplicates(sample: DataFrame) -> DataFrame:
    """Drop near-duplicate toxic documents, which would make all their rare words look toxic."""

    def compute_sketches(texts: Texts) -> Columns:
        words = Words(texts, WHITE_SPACE)
        hashes_by_text = np.split(words.hashes().view(np.int64), words.bounds[1:-1])
        return [
            [
                np.unique(h[2:] + 3 * h[1:-1] + 5 * h[:-2])[:_SKETCH_SIZE]
                for h in hashes_by_text
            ]
        ]

    seen_hashes, duplicate_ids = set(), []
    sketches = map_texts(
        sample.filter("label = 1"), compute_sketches, "sketch array<long>"
    )
    for doc_id, sketch in sorted(sketches.collect()):
        if 2 * len(seen_hashes.intersection(sketch)) > len(sketch):
            duplicate_ids.append(doc_id)
        seen_hashes.update(sketch)
    duplicates_df = sample.sparkSession.createDataFrame(
        pa.table({"doc_id": pa.array(duplicate_ids, pa.int64())})
    )
    return sample.join(broadcast(duplicates_df), "doc_id", "left_anti")


def _select_toxic_cues(
    sample: DataFrame, min_precision: float, max_e_value: float
) -> np.ndarray:
    cue_counts = (
        map_batches(sample, _count_cues, "cue long, documents long, toxic long")
        .groupBy("cue")
        .agg(F.sum("documents").alias("documents"), F.sum("toxic").alias("toxic"))
    )
    candidate_sql = f"IF(toxic > 1 AND toxic >= {min_precision} * documents, struct(cue, toxic), NULL)"
    by_doc_freq = (
        cue_counts.groupBy("documents")
        .agg(count("*"), F.sum("toxic"), collect_list(expr(candidate_sql)))
        .collect()
    )
    total_occurrences = sum(doc_freq * n_cues for doc_freq, n_cues, _, _ in by_doc_freq)
    base_rate = (sum(n_toxic for _, _, n_toxic, _ in by_doc_freq) + 1) / (
        total_occurrences + 2
    )
    e_values = {
        cue: n_cues * _binomial_tail(n_toxic, doc_freq, base_rate)
        for doc_freq, n_cues, _, candidates in by_doc_freq
        for cue, n_toxic in candidates
    }
    significant_cues, likely_cues = (
        np.array(
            [cue for cue, e_value in e_values.items() if e_value < threshold], np.int64
        )
        for threshold in (min(_SIGNIFICANCE_LEVEL, max_e_value), max_e_value)
    )
    return np.union1d(
        significant_cues, _find_necessary_cues(sample, significant_cues, likely_cues)
    )


def _find_necessary_cues(
    sample: DataFrame, significant_cues: np.ndarray, likely_cues: np.ndarray
) -> np.ndarray:
    """Return the likely cues that occur in a toxic document with no significant cue."""

    def select_necessary(tokens: Tokens) -> np.ndarray:
        text_indices = tokens.words.owners
        covered_texts = text_indices[
            np.isin(tokens.cues, significant_cues).any(axis=1)[tokens.which]
        ]
        return np.intersect1d(
            tokens.cues[tokens.which[~np.isin(text_indices, covered_texts)]],
            likely_cues,
        )

    return _collect_cues_from_toxic_texts(sample, select_necessary)


def _count_cues(batches: Iterator[pa.RecordBatch]) -> Iterator[Columns]:
    """Yield each cue's total and toxic document counts, partially aggregated per slice."""
    for batch in batches:
        for row_slice, texts in iter_text_slices(batch["text"]):
            tokens = Tokens(texts)
            cues, inverse = np.unique(tokens.cues, return_inverse=True)
            pairs = np.sort(
                inverse[tokens.which] * len(texts) + tokens.words.owners[:, None], None
            )
            cue_indices, text_indices = np.divmod(
                pairs[np.diff(pairs, prepend=-1) > 0], len(texts)
            )
            toxic_counts = np.bincount(
                cue_indices[batch["label"][row_slice].to_numpy()[text_indices] == 1],
                None,
                len(cues),
            )
            is_valid = cues != 0
            yield cues[is_valid], np.bincount(cue_indices, None, len(cues))[
                is_valid
            ], toxic_counts[is_valid]


def _find_related_cues(sample: DataFrame, toxic_cues: np.ndarray) -> np.ndarray:
    """Return all cues of the words in toxic documents that have at least one toxic cue."""

    def select_related(tokens: Tokens) -> np.ndarray:
        return np.setdiff1d(
            tokens.cues[np.isin(tokens.cues, toxic_cues).any(axis=1)], [0]
        )

    return _collect_cues_from_toxic_texts(sample, select_related)


def _collect_cues_from_toxic_texts(
    sample: DataFrame, select_cues: Callable[[Tokens], np.ndarray]
) -> np.ndarray:
    def process_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[Columns]:
        for batch in batches:
            for _, texts in iter_text_slices(batch["text"]):
                yield [select_cues(Tokens(texts))]

    return np.unique(
        map_batches(
            sample.filter("label = 1"), process_partition, "cue long"
        ).toArrow()["cue"]
    )


def _extract_passages(
    cues: Broadcast, batches: Iterator[pa.RecordBatch]
) -> Iterator[Columns]:
    """Yield passages around words with a related cue, and from the middle of each clean text."""
    toxic_cues, related_cues = cues.value
    for batch in batches:
        for row_slice, texts in iter_text_slices(batch["text"]):
            tokens = Tokens(texts)
            labels = batch["label"][row_slice].to_numpy()
            words, in_toxic_text = tokens.words, labels[tokens.words.owners] == 1
            is_toxic = (
                np.isin(tokens.cues, toxic_cues).any(axis=1)[tokens.which]
                & in_toxic_text
            )
            strata = (tokens.cues * np.isin(tokens.cues, related_cues)).sum(axis=1)[
                tokens.which
            ]
            # Skip hard negatives in toxic documents: they may be insults too rare to be detected.
            strata[in_toxic_text & ~is_toxic] = 0
            is_clean_text = (labels == 0) & (words.counts > 0)
            middle_words = (words.bounds[:-1] + words.counts // 2)[is_clean_text]
            strata[middle_words] += (
                1 + words.counts[is_clean_text] % _NUM_CLEAN_PASSAGE_BUCKETS
            )
            if rows := [
                (strata[i], *_build_passage(words, i, is_toxic))
                for i in np.flatnonzero(strata)
            ]:
                yield list(map(list, zip(*rows)))


def _build_passage(
    words: Words, centre: int, is_toxic: np.ndarray
) -> tuple[str, list[tuple[int, int]]]:
    start_word, end_word = words.bounds[words.owners[centre] :][:2]
    text, spans = "", []
    for i in range(
        max(centre - CONTEXT_WORDS, start_word),
        min(centre + CONTEXT_WORDS + 1, end_word),
    ):
        word = words.texts.raw[words.starts[i] : words.ends[i]].decode()
        if is_toxic[i]:
            spans.append((len(text), len(text) + len(word)))
        text += f"{word} "
    return text.rstrip(" "), spans


def _binomial_tail(min_successes: int, trials: int, probability: float) -> float:
    """Return the binomial probability of at least `min_successes` successes."""
    return sum(
        math.exp(
            math.lgamma(trials + 1)
            - math.lgamma(successes + 1)
            - math.lgamma(trials - successes + 1)
            + successes * math.log(probability)
            + (trials - successes) * math.log1p(-probability)
        )
        for successes in range(min_successes, trials + 1)
    )
