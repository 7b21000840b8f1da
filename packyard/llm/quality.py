"""Score document quality with k-nearest neighbours in a latent semantic analysis (LSA) space.

Each text is a bag of two kinds of terms: hashed words and word shapes. A word shape encodes the
word's character classes, length and repetition, so all-caps, symbol-heavy and repetitive text has
similar features in any language. The latent space is a truncated SVD of the labelled sample's
IDF-weighted term vectors.

The labelled vectors are broadcast, and their number is configurable. Each document is compared
with all of them by exact, blockwise search within its partition, so the corpus is not shuffled.
"""

from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql.functions import col

from packyard.llm.sampling import labelled_sample
from packyard.llm.tasks import Columns, map_texts, broadcast_model
from packyard.llm.texts import WHITE_SPACE, Texts, Words

NUM_WORD_TERMS = 1024

# A word shape combines a bitmask of five ASCII character classes (these four plus "other"), a
# length bin and a repetition level.
_CHAR_CLASS_PREDICATES = (str.islower, str.isupper, str.isdigit, ".,".__contains__)
_WORD_LENGTH_BINS = (4, 12)
_WORD_SHAPE_DIMS = (
    2 ** (len(_CHAR_CLASS_PREDICATES) + 1),
    len(_WORD_LENGTH_BINS) + 1,
    3,
)
NUM_TERMS = NUM_WORD_TERMS + int(np.prod(_WORD_SHAPE_DIMS))

_BLOCK_ROWS = 128
_HASH_MULTIPLIER = np.uint64(0x9E3779B97F4A7C15)


@dataclass(frozen=True)
class QualityModel:
    """A k-NN model: the term-to-latent `projection`, and training `vectors` with their `labels`."""

    projection: np.ndarray
    vectors: np.ndarray
    labels: np.ndarray
    neighbours: int
    sharpness: float

    def score(self, texts: Texts) -> np.ndarray:
        """Return the similarity-weighted mean label of each text's nearest neighbours."""
        terms = term_vectors(texts)
        latent = _normalise_rows(terms @ self.projection)
        blocks = np.split(latent, range(_BLOCK_ROWS, len(latent), _BLOCK_ROWS))
        return np.concatenate([self.vote(block) for block in blocks]) * terms.any(
            axis=1
        )

    def vote(self, latent: np.ndarray) -> np.ndarray:
        """Return the weighted k-NN vote for each unit vector, including ties at the k-th rank."""
        scores = np.full(len(latent), (self.labels.sum() + 1) / (len(self.labels) + 2))
        if len(self.labels) == 0:
            return scores
        similarities = latent @ self.vectors.T
        kth_idx = max(len(self.labels) - self.neighbours, 0)
        kth_similarity = np.partition(similarities, kth_idx, axis=1)[:, kth_idx]
        rows, neighbour_indices = np.nonzero(
            similarities > np.maximum(kth_similarity - 1e-12, 0)[:, None]
        )
        weights = similarities[rows, neighbour_indices] ** self.sharpness
        total_weight = np.bincount(rows, weights, len(latent))
        positive_weight = np.bincount(
            rows, weights * self.labels[neighbour_indices], len(latent)
        )
        return np.divide(
            positive_weight, total_weight, out=scores, where=total_weight > 0
        )


def fit_quality_model(
    documents: DataFrame,
    labels: DataFrame,
    sample_size: int = 8_000,
    dimensions: int = 48,
    neighbours: int = 15,
    sharpness: float = 24.0,
) -> QualityModel:
    """Fit the model on at most `sample_size` labelled documents, where `label` 1 means good quality.

    A neighbour's weight is its cosine similarity raised to the power `sharpness`. Identical term
    vectors are deduplicated and their labels averaged. Null and conflicting labels are dropped; if
    no labels remain, every non-blank text scores 0.5.
    """

    def serialise_term_vectors(texts: Texts) -> Columns:
        return [[row.tobytes() for row in term_vectors(texts).astype(np.float16)]]

    sample_df = labelled_sample(documents, labels, sample_size)
    deduplicated_df = (
        map_texts(sample_df, serialise_term_vectors, "terms binary", keep=["label"])
        .groupBy("terms")
        .avg("label")
    )
    rows = sorted(deduplicated_df.collect())
    terms = np.frombuffer(b"".join(row[0] for row in rows), np.float16).reshape(
        -1, NUM_TERMS
    )

    idf = np.log((1 + len(terms)) / (1 + np.count_nonzero(terms, axis=0))) + 1
    blocks = np.split(terms, range(1024, len(terms), 1024))
    tfidf_blocks = (_normalise_rows(block * idf) for block in blocks)
    eigenvalues, eigenvectors = np.linalg.eigh(
        sum(block.T @ block for block in tfidf_blocks)
    )
    projection = idf[:, None] * eigenvectors[:, eigenvalues > 1e-9][:, -dimensions:]
    vectors = np.concatenate([_normalise_rows(block @ projection) for block in blocks])
    return QualityModel(
        projection, vectors, np.array([row[1] for row in rows]), neighbours, sharpness
    )


def score_quality(
    documents: DataFrame,
    model: QualityModel,
    threshold: float,
    with_document: bool = False,
) -> DataFrame:
    """Score the quality of each document's full `text`.

    Returns `doc_id`, a `score` from 0 to 1, and `predicted`, which is 1 if `score >= threshold`.

    A null, empty or blank text scores 0. A text with no similar labelled text falls back to the
    smoothed share of positive labels. Every row is scored, including duplicates and rows with a
    null id. Other columns are ignored unless `with_document` is set, which adds the input row as
    `document`. Empty input produces empty output.
    """
    model_broadcast = broadcast_model(documents.sparkSession, model)
    scored_df = map_texts(
        documents,
        lambda texts: [model_broadcast.value.score(texts)],
        "score double",
        with_document=with_document,
    )
    return scored_df.withColumn("predicted", (col("score") >= threshold).cast("int"))


def term_vectors(texts: Texts) -> np.ndarray:
    """Return one row per text with the square root of each term's relative frequency."""
    words = Words(texts, WHITE_SPACE)
    hashes = words.hashes()
    term_ids = np.stack(
        [
            (hashes % NUM_WORD_TERMS).view(np.int64),
            NUM_WORD_TERMS + _word_shape_ids(words, hashes),
        ]
    )
    counts = np.bincount(
        (term_ids + words.owners * NUM_TERMS).ravel(), minlength=len(texts) * NUM_TERMS
    )
    return np.sqrt(counts.reshape(-1, NUM_TERMS) / np.maximum(words.counts, 1)[:, None])


def _word_shape_ids(words: Words, hashes: np.ndarray) -> np.ndarray:
    byte_classes = np.frombuffer(words.texts.raw.translate(_BYTE_CLASS_BITS), np.uint8)
    class_masks = np.bitwise_or.reduceat(byte_classes, words.starts)
    length_bins = np.searchsorted(_WORD_LENGTH_BINS, words.ends - words.starts)
    return np.ravel_multi_index(
        (class_masks, length_bins, _repetition_levels(words, hashes)), _WORD_SHAPE_DIMS
    )


def _repetition_levels(words: Words, hashes: np.ndarray) -> np.ndarray:
    """Return 2 if a word repeats the previous one, 1 if it ends a trigram seen earlier in its text, else 0."""
    positions = np.arange(len(words)) - words.bounds[words.owners]
    trigram_hashes = words.owners.astype(np.uint64)
    for lag in range(3):
        trigram_hashes = trigram_hashes * _HASH_MULTIPLIER + np.roll(hashes, lag) * (
            positions >= lag
        )
    # Dictionary encoding assigns indices in order of first occurrence.
    trigram_ids = pa.array(trigram_hashes).dictionary_encode().indices.to_numpy()
    seen_before = np.diff(np.maximum.accumulate(trigram_ids), prepend=-1) == 0
    return np.where((hashes == np.roll(hashes, 1)) & (positions > 0), 2, seen_before)


def _char_class_bit(code: int) -> int:
    if code >= 128 or code in WHITE_SPACE:
        return 0
    return 1 << next(
        (
            i
            for i, predicate in enumerate(_CHAR_CLASS_PREDICATES)
            if predicate(chr(code))
        ),
        len(_CHAR_CLASS_PREDICATES),
    )


_BYTE_CLASS_BITS = bytes(map(_char_class_bit, range(256)))


def _normalise_rows(matrix: np.ndarray) -> np.ndarray:
    return matrix / np.maximum(np.linalg.norm(matrix, axis=1, keepdims=True), 1e-12)
