"""Word-level toxic span detection with a linear-chain conditional random field (CRF).

A word's features are the word, its stems and its neighbouring words. The model is fitted on a
bounded sample of passages with word labels, then broadcast. Each document is tagged as one sequence
regardless of length, without a shuffle. Its score is a logistic function of its summed marginals
and its length. `token_labels` trains the whole pipeline from document-level labels alone.
"""

import re
from dataclasses import dataclass, replace

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql.functions import col
from xxhash import xxh64_intdigest

from packyard.llm.crf import ChainCrf, fit_crf, minimise
from packyard.llm.sampling import hash_sample
from packyard.llm.tasks import Columns, map_texts, broadcast_model
from packyard.llm.texts import (
    NOT_ALPHANUMERIC,
    Texts,
    Words,
    to_python_list,
    find_true_runs,
)

STEM_LENGTHS = (4, 5, 6, 7)

# Regularise a word's own features lightly; neighbour features need stronger evidence.
OWN_PENALTY, NEIGHBOUR_PENALTY = 0.01, 1.0

# Marginals below this threshold are not summed, so length alone never makes a text toxic.
MIN_TOXIC_PROBABILITY = 0.05

# Intercept and coefficients of log(1 + toxic words) and log(1 + words) in a document's log odds.
# Before calibration, a single word with toxic probability 1 gives a score of 0.99.
PRIOR_SCORE_WEIGHTS = (-6.0, 15.0, 0.0)
_CALIBRATION_PENALTY = 0.1
_CALIBRATION_STEPS = 100

# UTF-8 bytes of Latin-1 and general punctuation and emoji: word delimiters, like ASCII punctuation.
_UNICODE_PUNCTUATION = re.compile(
    rb"\xc2[\x80-\xbf]|\xe2[\x80\x81].|\xf0\x9f..", re.DOTALL
)


class Tokens:
    """A tokenised batch of texts. Row `which[n]` of `cues` holds the feature keys of word n: a hash
    of the lowercased word, then its stems, with 0 where the word is too short for a stem.
    """

    def __init__(self, texts: Texts):
        cleaned = _UNICODE_PUNCTUATION.sub(
            lambda match: b" " * len(match[0]), texts.raw
        )
        self.words = Words(Texts(cleaned, texts.offsets), NOT_ALPHANUMERIC)
        encoded = self.words.lowered.dictionary_encode()
        self.which = encoded.indices.to_numpy()

        lowered = pc.utf8_lower(encoded.dictionary.cast(pa.large_string())).cast(
            pa.large_binary()
        )
        distinct_words = to_python_list(lowered)
        lengths = pc.binary_length(lowered).to_numpy()
        prefixes = np.array(distinct_words, "S8").view("<i8")
        stems = [
            (prefixes & 2 ** (8 * length) - 1) * (lengths > length)
            for length in STEM_LENGTHS
        ]
        hashes = np.fromiter(map(xxh64_intdigest, distinct_words), np.uint64)
        self.cues = np.column_stack([hashes.view(np.int64), *stems])

        self.is_first = np.zeros(len(self.words), bool)
        self.is_first[self.words.bounds[:-1][self.words.counts > 0]] = True

    def features(
        self, vocabulary: np.ndarray
    ) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """Return feature ids for each row of `cues` and each word's left and right neighbour."""
        indices = pc.index_in(self.cues.ravel(), pa.array(vocabulary)).fill_null(-1)
        own_ids = indices.to_numpy().reshape(self.cues.shape) + 1
        word_ids = own_ids[self.which, 0]
        left = np.roll(word_ids, 1) * ~self.is_first
        right = np.roll(word_ids * ~self.is_first, -1)
        return (
            own_ids,
            left + (left > 0) * len(vocabulary),
            right + (right > 0) * 2 * len(vocabulary),
        )


@dataclass(frozen=True)
class SpanTagger:
    """A feature vocabulary, a fitted CRF and the weights that map marginals to a document score."""

    vocabulary: np.ndarray
    crf: ChainCrf
    score_weights: tuple[float, ...] = PRIOR_SCORE_WEIGHTS

    def tag(self, texts: Texts) -> Columns:
        """Return each text's score, word count, expected toxic word count and toxic spans."""
        tokens = Tokens(texts)
        words, weights = tokens.words, self.crf.weights
        own_ids, left, right = tokens.features(self.vocabulary)
        emissions = (
            weights[own_ids].sum(axis=1)[tokens.which] + weights[left] + weights[right]
        )
        marginals = self.crf.marginals(emissions, tokens.is_first).clip(0, 1)

        spans = [[]] * len(texts)
        for text_index in np.unique(words.owners[marginals >= 0.5]):
            start, end = words.bounds[text_index : text_index + 2]
            run_starts, run_ends = find_true_runs(marginals[start:end] >= 0.5)
            offsets = texts.code_points_before(
                text_index, words.byte_spans(start + run_starts, start + run_ends)
            )
            peaks = np.maximum.reduceat(marginals[start:end], run_starts)
            spans[text_index] = [
                (*span, peak) for span, peak in zip(offsets.tolist(), peaks.tolist())
            ]

        toxic_counts = np.bincount(
            words.owners, marginals * (marginals >= MIN_TOXIC_PROBABILITY), len(texts)
        )
        scores = _sigmoid(
            _build_calibration_features(words.counts, toxic_counts) @ self.score_weights
        )
        return scores * (words.counts > 0), words.counts, toxic_counts, spans


def fit_span_tagger(passages: DataFrame, sample_size: int = 6_000) -> SpanTagger:
    """Fit the model on at most `sample_size` passages with labelled words.

    A passage has a `text` and `spans`, an array of `start` and `end` character offsets; words that
    start inside a span are labelled toxic. If there are none, the model tags nothing as toxic.
    """
    sample = hash_sample(
        passages.select("text", "spans").dropna(subset="text"), "text", sample_size
    )
    rows = sorted(sample.collect(), key=repr)
    texts = Texts.of([row.text for row in rows])
    tokens = Tokens(texts)
    tags = np.zeros(len(tokens.words), np.int64)
    for text_index, row in enumerate(rows):
        word_slice = slice(*tokens.words.bounds[text_index : text_index + 2])
        starts = texts.code_points_before(text_index, tokens.words.starts[word_slice])
        for span in row.spans or ():
            tags[word_slice] |= (span.start <= starts) & (starts < span.end)
    if not tags.any():
        return SpanTagger(
            np.empty(0, np.int64), ChainCrf(np.zeros(1), -np.inf, np.zeros((2, 2)))
        )

    # Only features seen on or next to a toxic word get weights; the bias term covers the rest.
    near_toxic = (tags | np.roll(tags, 1) | np.roll(tags, -1)) > 0
    feature_keys = [
        tokens.cues[tokens.which[tags > 0]].ravel(),
        tokens.cues[tokens.which[near_toxic], 0],
    ]
    vocabulary = np.setdiff1d(np.concatenate(feature_keys), [0])
    own_ids, left, right = tokens.features(vocabulary)
    penalties = np.repeat(
        [OWN_PENALTY, NEIGHBOUR_PENALTY], [1 + len(vocabulary), 2 * len(vocabulary)]
    )
    features = np.column_stack([own_ids[tokens.which], left, right])
    return SpanTagger(vocabulary, fit_crf(features, tags, tokens.is_first, penalties))


def calibrate(tagger: SpanTagger, sample: DataFrame) -> SpanTagger:
    """Fit the document score weights by logistic regression on a bounded `text`/`label` sample."""
    broadcast_tagger = broadcast_model(sample.sparkSession, tagger)
    counts_df = map_texts(
        sample,
        lambda texts: broadcast_tagger.value.tag(texts)[1:3],
        "words long, toxic double",
        ["label"],
    )
    labels, word_counts, toxic_counts = (
        np.array(sorted(counts_df.collect())).reshape(-1, 3).T
    )
    # Centre the length, or its weight would absorb the bias and mask toxicity in long texts.
    mean_log_length = np.log1p(word_counts).sum() / max(len(word_counts), 1)
    features = _build_calibration_features(word_counts, toxic_counts) - [
        0,
        0,
        mean_log_length,
    ]

    def objective(delta: np.ndarray) -> tuple[float, np.ndarray]:
        log_odds = features @ (PRIOR_SCORE_WEIGHTS + delta)
        penalty = _CALIBRATION_PENALTY * delta
        loss = np.logaddexp(0, log_odds).sum() - labels @ log_odds + penalty @ delta / 2
        return loss, (_sigmoid(log_odds) - labels) @ features + penalty

    delta = minimise(objective, np.zeros(len(PRIOR_SCORE_WEIGHTS)), _CALIBRATION_STEPS)
    bias, count_weight, length_weight = PRIOR_SCORE_WEIGHTS + delta
    return replace(
        tagger,
        score_weights=(
            bias - length_weight * mean_log_length,
            count_weight,
            length_weight,
        ),
    )


def score_toxicity(
    documents: DataFrame, tagger: SpanTagger, threshold: float
) -> DataFrame:
    """Tag each document's full `text` and aggregate the marginals into a toxicity score.

    Returns `doc_id`, a `score` from 0 to 1, `n_words`, the expected number of `toxic_words`, the
    toxic `spans` as character offsets with their peak probability, and `predicted`, which is 1
    when the score is at least `threshold`.

    A null text or one without words scores 0. Every row is scored, including duplicates and rows
    with a null id. Other columns are ignored, and empty input gives empty output.
    """
    broadcast_tagger = broadcast_model(documents.sparkSession, tagger)
    spans_type = "array<struct<start: long, end: long, probability: double>>"
    scored = map_texts(
        documents,
        lambda texts: broadcast_tagger.value.tag(texts),
        f"score double, n_words long, toxic_words double, spans {spans_type}",
    )
    return scored.withColumn("predicted", (col("score") >= threshold).cast("int"))


def _build_calibration_features(
    word_counts: np.ndarray, toxic_counts: np.ndarray
) -> np.ndarray:
    return np.column_stack(
        [np.ones(len(word_counts)), np.log1p(toxic_counts), np.log1p(word_counts)]
    )


def _sigmoid(log_odds: np.ndarray) -> np.ndarray:
    return np.exp(-np.logaddexp(0, -log_odds))
