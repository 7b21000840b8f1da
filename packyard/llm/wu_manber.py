"""Multi-pattern matching (Wu and Manber, 1994) over sequences of integer symbols."""

import numpy as np
from numpy.lib.stride_tricks import sliding_window_view

from packyard.llm.texts import expand_ranges

MAX_BLOCK_SIZE = 3
MAX_TABLE_BITS = 24

# The text is split into lanes of this length, each with its own cursor, for a vectorised scan.
LANE_LENGTH = 128

_HASH_MULTIPLIER = np.uint64(0x9E3779B97F4A7C15)


class WuManber:
    """Finds all occurrences of equal-length patterns, given as the rows of `patterns`.

    The block of symbols ending at the cursor is hashed into a shift table, which gives how far the
    cursor can advance without missing a match. Where the shift is zero, the same hash identifies
    a bucket of patterns with that suffix. Each bucket is sorted by prefix hash, so a large bucket
    costs only a binary search. The remaining candidates are verified symbol by symbol.
    """

    def __init__(self, patterns: np.ndarray):
        self._patterns = patterns
        self.length = patterns.shape[1]
        self._block = min(MAX_BLOCK_SIZE, (self.length + 1) // 2)
        self._bits = min(MAX_TABLE_BITS, (64 * len(patterns)).bit_length())

        max_shift = self.length - self._block + 1
        self._shifts = np.full(2**self._bits, max_shift, np.min_scalar_type(max_shift))
        for start in range(max_shift):
            blocks = patterns[:, start : start + self._block]
            self._shifts[_hash(blocks, self._bits)] = max_shift - 1 - start

        keys = self._bucket_keys(patterns)
        self._order = np.argsort(keys)
        self._keys = keys[self._order]

    def search(self, text: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Return the start offset and pattern index of every match, including overlapping ones."""
        if len(text) < self.length:
            return np.empty(0, np.int64), np.empty(0, np.int64)
        starts = self._candidates(text)
        windows = sliding_window_view(text, self.length)
        keys = self._bucket_keys(windows[starts])
        lower_bounds = np.searchsorted(self._keys, keys, "left")
        counts = np.searchsorted(self._keys, keys, "right") - lower_bounds
        starts = np.repeat(starts, counts)
        pattern_ids = self._order[expand_ranges(lower_bounds, counts)]
        is_match = (windows[starts] == self._patterns[pattern_ids]).all(axis=1)
        return starts[is_match], pattern_ids[is_match]

    def _candidates(self, text: np.ndarray) -> np.ndarray:
        """Return the start offsets of the windows that the shift table cannot skip."""
        suffix_blocks = sliding_window_view(text, self._block)[
            self.length - self._block :
        ]
        cursors = np.arange(0, len(suffix_blocks), LANE_LENGTH)
        lane_ends = np.minimum(cursors + LANE_LENGTH, len(suffix_blocks))
        candidates = []
        while len(cursors):
            shifts = self._shifts[_hash(suffix_blocks[cursors], self._bits)]
            candidates.append(cursors[shifts == 0])
            cursors = cursors + np.maximum(shifts, 1)
            is_active = cursors < lane_ends
            cursors = cursors[is_active]
            lane_ends = lane_ends[is_active]
        return np.concatenate(candidates)

    def _bucket_keys(self, windows: np.ndarray) -> np.ndarray:
        prefixes, suffixes = np.split(windows, [self.length - self._block], axis=1)
        return _hash(suffixes, self._bits) << 32 | _hash(prefixes, 32)


def _hash(rows: np.ndarray, bits: int) -> np.ndarray:
    hashes = np.zeros(len(rows), np.uint64)
    for symbols in rows.T:
        hashes = (hashes ^ hashes >> 32 ^ symbols.astype(np.uint64)) * _HASH_MULTIPLIER
    return (hashes >> 64 - bits).view(np.int64)
