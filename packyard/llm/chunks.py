"""Chunk-level caching for byte-level BPE tokenizers, to avoid re-encoding repeated words.

Under the standard byte-level split pattern, some positions are pre-token boundaries regardless of
context. Text can be split there and each chunk encoded independently. Most chunks are cache hits.
"""

import string
from collections.abc import Callable

import numpy as np
import pyarrow as pa

from packyard.llm.texts import (
    Texts,
    to_python_list,
    binary_array,
    expand_ranges,
    lengths_to_offsets,
)

ID_TYPE = np.dtype("<u4")

# The cache uses up to about 100 MB: a hash table with one chunk per slot, plus a token id pool.
SLOT_BITS = 21
POOL_IDS = 8_000_000
KEY_BYTES = 15

_SLOT_DTYPE = np.dtype(
    [("low", "u8"), ("high", "u8"), ("start", "u4"), ("count", "u4")]
)
_BYTE_MASKS = np.array([2 ** (8 * size) - 1 for size in range(9)], np.uint64)
_HASH_MULTIPLIER = np.uint64(0x9E3779B97F4A7C15)

_ALPHANUMERIC = np.isin(
    range(256), list((string.ascii_letters + string.digits).encode())
)
_MAY_START_CHUNK = bytes(chr(code) in f" \n{string.punctuation}" for code in range(256))

# The second-to-last byte of each multi-byte UTF-8 whitespace character.
_IS_UNICODE_SPACE_BYTE = np.isin(range(256), [0x80, 0x81, 0x9A, 0xA0, 0xC2])


class ChunkEncoder:
    """Cache for a function that encodes chunks into concatenated ids and per-chunk token counts.

    Short chunks are keyed by their raw bytes, so hash collisions cannot cause false hits. Longer
    chunks are not cached. The cache is cleared when the token id pool is full.
    """

    def __init__(
        self, encode_chunks: Callable[[list[str]], tuple[np.ndarray, np.ndarray]]
    ):
        self._encode_chunks = encode_chunks
        self._clear()

    def __call__(self, texts: Texts) -> pa.Array:
        """Encode each text as a list of token ids."""
        chunk_offsets = _cuts(texts)
        low, high = _keys(texts.raw, chunk_offsets)
        slots = (
            (low ^ low >> 29 ^ high * _HASH_MULTIPLIER) * _HASH_MULTIPLIER
            >> 64 - SLOT_BITS
        ).view("i8")
        entries = self._slots.take(slots)
        is_cacheable = np.diff(chunk_offsets) <= KEY_BYTES
        misses = np.flatnonzero(
            (entries["low"] != low) | (entries["high"] != high) | ~is_cacheable
        )
        if len(misses):
            missed_chunks = (
                binary_array(texts.raw, chunk_offsets).take(misses).dictionary_encode()
            )
            ids, counts = self._encode_chunks(
                to_python_list(missed_chunks.dictionary.cast(pa.large_string()))
            )
            starts = self._add_to_pool(ids) + lengths_to_offsets(counts)
            dict_indices = missed_chunks.indices.to_numpy()
            entry_fields = (
                low[misses],
                high[misses],
                starts[dict_indices],
                counts[dict_indices],
            )
            entries[misses] = np.rec.fromarrays(entry_fields, _SLOT_DTYPE)
            cacheable_misses = misses[is_cacheable[misses]]
            self._slots[slots[cacheable_misses]] = entries[cacheable_misses]

        counts = entries["count"].astype(np.int64)
        ids = self._pool[expand_ranges(entries["start"], counts)]
        if self._used > POOL_IDS:
            self._clear()
        return to_id_list_array(
            ids,
            lengths_to_offsets(counts)[np.searchsorted(chunk_offsets, texts.offsets)],
        )

    def _add_to_pool(self, ids: np.ndarray) -> int:
        start, self._used = self._used, self._used + len(ids)
        if self._used > len(self._pool):
            self._pool = np.resize(self._pool, self._used)
        self._pool[start : self._used] = ids
        return start

    def _clear(self) -> None:
        self._slots = np.zeros(2**SLOT_BITS, _SLOT_DTYPE)
        self._pool = np.zeros(POOL_IDS, np.int32)
        self._used = 0


def to_id_list_array(ids: np.ndarray, offsets: np.ndarray) -> pa.Array:
    """Build an Arrow list array of int32 from flat token ids and list offsets."""
    return pa.ListArray.from_arrays(
        pa.array(offsets, pa.int32()), ids.astype(np.int32, copy=False)
    )


def packed_ids(id_lists: pa.Array, id_type: np.dtype = ID_TYPE) -> pa.Array:
    """Pack each list of token ids into a single binary value."""
    raw = id_lists.flatten().to_numpy().astype(id_type).tobytes()
    return binary_array(
        raw, lengths_to_offsets(id_lists.value_lengths().to_numpy()) * id_type.itemsize
    )


def _cuts(texts: Texts) -> np.ndarray:
    """Return chunk byte offsets: the text boundaries plus guaranteed pre-token boundaries.

    A pre-token always ends before a space or line feed that follows non-whitespace, between an
    ASCII alphanumeric and ASCII punctuation, and between a single line feed and an ASCII
    alphanumeric.
    """
    candidates = np.flatnonzero(
        np.frombuffer(texts.raw.translate(_MAY_START_CHUNK), bool)
    )
    padded = np.frombuffer(b"  " + texts.raw + b" ", np.uint8)
    prev2_byte, prev_byte, curr_byte, next_byte = (
        padded[shift:][candidates] for shift in range(4)
    )
    after_non_space = (prev_byte > ord(" ")) & ~(
        (prev_byte >= 0x80) & _IS_UNICODE_SPACE_BYTE[prev2_byte]
    )

    is_boundary = np.zeros(len(texts.raw) + 1, bool)
    is_boundary[candidates] = np.where(
        curr_byte <= ord(" "), after_non_space, _ALPHANUMERIC[prev_byte]
    )
    is_boundary[
        candidates[
            (curr_byte == ord("\n")) & after_non_space & _ALPHANUMERIC[next_byte]
        ]
        + 1
    ] = True
    is_boundary[texts.offsets] = True
    return np.flatnonzero(is_boundary)


def _keys(raw: bytes, chunk_offsets: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Pack each chunk's first `KEY_BYTES` bytes and their count into a cache key of two uint64s."""
    uint64_windows = np.ndarray(len(raw) + 9, "<u8", raw + bytes(16), strides=1)
    starts = chunk_offsets[:-1]
    sizes = np.minimum(np.diff(chunk_offsets), KEY_BYTES)
    low = uint64_windows[starts] & _BYTE_MASKS[np.minimum(sizes, 8)]
    high = uint64_windows[8:][starts] & _BYTE_MASKS[np.maximum(sizes - 8, 0)]
    return low, high | sizes.view(np.uint64) << 56
