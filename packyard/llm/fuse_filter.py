"""Binary fuse filters (Graf and Lemire, 2022) for static sets of 64-bit keys, at ~9 bits per key.

Each key hashes to one byte in each of three consecutive segments of an array. The bytes are
assigned so that every member's three bytes XOR to its fingerprint. There are no false negatives,
and the false positive rate is 1/256.
"""

import math
from dataclasses import dataclass
from itertools import count

import numpy as np

ARITY = 3
MAX_SEGMENT_BITS = 18


@dataclass(frozen=True)
class FuseFilter:
    """An immutable binary fuse filter. Its three fields are its complete serialised state."""

    seed: int
    segment_length: int
    fingerprints: bytes

    @classmethod
    def of(cls, keys: np.ndarray) -> "FuseFilter":
        """Build a filter from `keys`. Duplicates and key order do not affect the result."""
        keys = np.unique(keys)
        segment_length, array_length = _compute_dimensions(len(keys))
        for seed in count():
            slots, key_fingerprints = _compute_slots_and_fingerprints(
                keys, seed, segment_length, array_length
            )
            if (layers := _peel(slots, array_length)) is not None:
                break
        table = np.zeros(array_length, np.uint8)
        for key_indices, assigned_slots in reversed(layers):
            table[assigned_slots] = key_fingerprints[
                key_indices
            ] ^ np.bitwise_xor.reduce(table[slots[:, key_indices]])
        return cls(seed, segment_length, table.tobytes())

    def may_contain(self, keys: np.ndarray) -> np.ndarray:
        """Return a boolean mask over `keys`, where False means definitely not in the set."""
        table = np.frombuffer(self.fingerprints, np.uint8)
        slots, key_fingerprints = _compute_slots_and_fingerprints(
            keys, self.seed, self.segment_length, len(table)
        )
        return np.bitwise_xor.reduce(table[slots]) == key_fingerprints


def _compute_dimensions(num_keys: int) -> tuple[int, int]:
    """Return the segment length and array length, using the paper's formulas for arity 3."""
    log_keys = math.log(max(num_keys, 2))
    segment_length = 2 ** min(int(log_keys / math.log(3.33) + 2.25), MAX_SEGMENT_BITS)
    capacity = num_keys * max(1.125, 0.875 + 0.25 * math.log(1e6) / log_keys)
    return (
        segment_length,
        max(math.ceil(capacity / segment_length), ARITY) * segment_length,
    )


def _compute_slots_and_fingerprints(
    keys: np.ndarray, seed: int, segment_length: int, array_length: int
) -> tuple[np.ndarray, np.ndarray]:
    """Return the keys' slot indices, with shape (3, len(keys)), and their fingerprints."""
    key_hash = _splitmix64(keys.astype(np.uint64) + np.uint64(seed))
    offset_hash = _splitmix64(key_hash)
    start_segment = (key_hash >> 32) * (
        array_length // segment_length - ARITY + 1
    ) >> 32
    slots = [
        (start_segment + step) * segment_length
        + (offset_hash >> MAX_SEGMENT_BITS * step & segment_length - 1)
        for step in range(ARITY)
    ]
    return np.array(slots, np.int64), key_hash.astype(np.uint8)


def _peel(
    slots: np.ndarray, array_length: int
) -> list[tuple[np.ndarray, np.ndarray]] | None:
    """Peel keys from singleton slots, layer by layer. Return the layers, or None if keys remain."""
    num_remaining = slots.shape[1]
    slot_counts = np.bincount(slots.ravel(), minlength=array_length)
    # XOR of the indices of the keys in each slot. Once only one key remains, this is its index.
    key_index_xor = np.zeros(array_length, np.int64)
    np.bitwise_xor.at(
        key_index_xor, slots.ravel(), np.tile(np.arange(num_remaining), ARITY)
    )

    layers = []
    singleton_slots = np.flatnonzero(slot_counts == 1)
    while len(singleton_slots):
        key_indices, first_occurrences = np.unique(
            key_index_xor[singleton_slots], return_index=True
        )
        layers.append((key_indices, singleton_slots[first_occurrences]))
        num_remaining -= len(key_indices)
        affected_slots = slots[:, key_indices].ravel()
        np.subtract.at(slot_counts, affected_slots, 1)
        np.bitwise_xor.at(key_index_xor, affected_slots, np.tile(key_indices, ARITY))
        singleton_slots = affected_slots[slot_counts[affected_slots] == 1]
    return None if num_remaining else layers


def _splitmix64(values: np.ndarray) -> np.ndarray:
    """Apply one step of the SplitMix64 generator to each value."""
    values = values + np.uint64(0x9E3779B97F4A7C15)
    values = (values ^ values >> 30) * np.uint64(0xBF58476D1CE4E5B9)
    values = (values ^ values >> 27) * np.uint64(0x94D049BB133111EB)
    return values ^ values >> 31
