"""Fuzzy hashing of 64-bit fingerprints with the perfect Golay (23, 12) code.

Every 23-bit word is within Hamming distance 3 of exactly one of the 4,096 codewords. Consider two
fingerprints at distance at most d and their midpoint, all split into segments. Each segment of the
midpoint decodes to a codeword. Both fingerprints reach those same codewords if the search radius
is extended beyond 3 by a slack of ceil(d / 2) bits, summed over the segments.

A 12-bit codeword index is not selective enough to be a key on its own. By the pigeonhole principle
at most d segments differ, so for each combination of d segments, a key concatenates their codeword
indices with the raw bits of the other segments. At d = 2, a fingerprint produces at most 33 keys
of 45 or 46 bits.
"""

from functools import cache
from itertools import combinations

import numpy as np

from packyard.llm.texts import expand_ranges

GENERATOR_POLYNOMIAL = 0b110001110101
WORD_BITS, CHECK_BITS, COVERING_RADIUS = 23, 11, 3

# (bit offset, width) of each segment. Segments are zero-padded to the word length.
SEGMENTS = ((0, 22), (22, 21), (43, 21))

MAX_DISTANCE = 4


def fuzzy_keys(
    fingerprints: np.ndarray, max_distance: int
) -> tuple[np.ndarray, np.ndarray]:
    """Return parallel arrays of fingerprint indices and their fuzzy hash keys.

    Fingerprints within Hamming distance `max_distance` share at least one key.
    """
    slack = (max_distance + 1) // 2
    all_fingerprint_indices, all_keys = [], []
    for combination_id, fuzzy_segments in enumerate(
        combinations(SEGMENTS, min(max_distance, len(SEGMENTS)))
    ):
        fingerprint_indices = np.arange(len(fingerprints))
        keys = np.full(len(fingerprint_indices), combination_id)
        remaining_slack = np.full(len(fingerprint_indices), slack)
        for offset, width in SEGMENTS:
            words = fingerprints[fingerprint_indices] >> offset & 2**width - 1
            if (offset, width) in fuzzy_segments:
                word_indices, codeword_indices, used_slack = find_nearby_codewords(
                    words, remaining_slack
                )
                fingerprint_indices = fingerprint_indices[word_indices]
                remaining_slack = remaining_slack[word_indices] - used_slack
                keys = keys[word_indices] << WORD_BITS - CHECK_BITS | codeword_indices
            else:
                keys = keys << width | words
        all_fingerprint_indices.append(fingerprint_indices)
        all_keys.append(keys)
    return np.concatenate(all_fingerprint_indices), np.concatenate(all_keys)


def find_nearby_codewords(
    words: np.ndarray, slack: np.ndarray
) -> tuple[np.ndarray, ...]:
    """Find all codewords within Hamming distance 3 + `slack` of each word.

    Returns parallel arrays of the word index, the codeword index and the distance in excess of 3.
    """
    errors, offsets, counts = _build_error_table(int(slack.max(initial=0)))
    syndromes = compute_syndromes(words)
    match_counts = counts[syndromes, slack]
    word_indices = np.repeat(np.arange(len(words)), match_counts)
    error_patterns = errors[expand_ranges(offsets[syndromes], match_counts)]
    return (
        word_indices,
        (words[word_indices] ^ error_patterns) >> CHECK_BITS,
        _excess_weight(error_patterns),
    )


def compute_syndromes(words: np.ndarray) -> np.ndarray:
    """Return each word modulo the generator polynomial. The syndrome of a codeword is zero."""
    for bit in reversed(range(CHECK_BITS, WORD_BITS)):
        words = words ^ (words >> bit & 1) * (GENERATOR_POLYNOMIAL << bit - CHECK_BITS)
    return words


def bit_patterns(width: int, max_weight: int) -> np.ndarray:
    """Return all `width`-bit words up to Hamming weight `max_weight`, as int64 in weight order."""
    bit_combinations = (
        bits
        for weight in range(max_weight + 1)
        for bits in combinations(range(width), weight)
    )
    return np.array(
        [sum(1 << bit for bit in bits) for bits in bit_combinations], np.uint64
    ).view(np.int64)


@cache
def _build_error_table(slack: int) -> tuple[np.ndarray, ...]:
    """Build the syndrome decoding table.

    Returns the error patterns sorted by syndrome and weight, each syndrome's start offset, and
    each syndrome's cumulative pattern count per slack value.
    """
    errors = bit_patterns(WORD_BITS, COVERING_RADIUS + slack)
    errors = errors[np.argsort(compute_syndromes(errors), kind="stable")]
    counts = np.zeros((2**CHECK_BITS, slack + 1), np.int64)
    np.add.at(counts, (compute_syndromes(errors), _excess_weight(errors)), 1)
    offsets = np.searchsorted(compute_syndromes(errors), np.arange(2**CHECK_BITS))
    return errors, offsets, counts.cumsum(axis=1)


def _excess_weight(errors: np.ndarray) -> np.ndarray:
    return np.maximum(np.bitwise_count(errors).astype(np.int64) - COVERING_RADIUS, 0)
