"""Batches of texts stored in a contiguous buffer, for vectorised word splitting and lookup."""

from collections.abc import Iterable, Iterator
from dataclasses import dataclass
from functools import cached_property
from itertools import pairwise

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from xxhash import xxh64_intdigest

WHITE_SPACE = b" \t\n\v\f\r"
NOT_ALPHANUMERIC = bytes(code for code in range(128) if not chr(code).isalnum())


@dataclass(frozen=True)
class Texts:
    """Concatenated UTF-8 texts. Text n is `raw[offsets[n]:offsets[n + 1]]`."""

    raw: bytes
    offsets: np.ndarray

    @classmethod
    def of(cls, texts: pa.Array | Iterable[str | None]) -> "Texts":
        """Build a batch, treating nulls as empty and replacing invalid UTF-8 with U+FFFD."""
        array = (
            texts if isinstance(texts, pa.Array) else pa.array(texts, pa.large_string())
        )
        parts = [
            _sanitise_utf8(part or b"")
            for part in to_python_list(array.cast(pa.large_binary()))
        ]
        return cls(b"".join(parts), lengths_to_offsets([len(part) for part in parts]))

    def __len__(self) -> int:
        return len(self.offsets) - 1

    def __iter__(self) -> Iterator[str]:
        return map(bytes.decode, self.as_bytes())

    def as_bytes(self) -> Iterator[bytes]:
        """Iterate over the texts as bytes."""
        return (self.raw[start:end] for start, end in pairwise(self.offsets.tolist()))

    def code_points_before(
        self, text_index: int, byte_offsets: np.ndarray
    ) -> np.ndarray:
        """Convert byte offsets in `raw` to character offsets within the given text."""
        start, end = self.offsets[text_index : text_index + 2]
        continuation_offsets = np.flatnonzero(
            np.frombuffer(self.raw[start:end], np.uint8) >> 6 == 0b10
        )
        return (
            byte_offsets
            - start
            - np.searchsorted(continuation_offsets, byte_offsets - start)
        )


class Words:
    """The words in a batch of texts: maximal runs of bytes other than the ASCII `separators`.

    Word n is `texts.raw[starts[n]:ends[n]]`. Text n contains words `bounds[n]` (inclusive) to
    `bounds[n + 1]` (exclusive).
    """

    def __init__(self, texts: Texts, separators: bytes):
        self.texts = texts
        self._separators = separators
        is_word_byte = bytes(code not in separators for code in range(256))
        in_word = np.frombuffer(b"\0" + texts.raw.translate(is_word_byte) + b"\0", bool)
        continues_word = in_word[:-1] & in_word[1:]
        continues_word[texts.offsets] = False
        self.starts = np.flatnonzero(in_word[1:] & ~continues_word)
        self.ends = np.flatnonzero(in_word[:-1] & ~continues_word)
        self.bounds = np.searchsorted(self.starts, texts.offsets)

    def __len__(self) -> int:
        return len(self.starts)

    @cached_property
    def counts(self) -> np.ndarray:
        """The number of words in each text."""
        return np.diff(self.bounds)

    @cached_property
    def owners(self) -> np.ndarray:
        """The index of the text that each word belongs to."""
        return np.repeat(np.arange(len(self.texts)), self.counts)

    @cached_property
    def lowered(self) -> pa.Array:
        """The ASCII-lowercased bytes of each word."""
        word_bytes = self.texts.raw.translate(None, self._separators).lower()
        return binary_array(word_bytes, lengths_to_offsets(self.ends - self.starts))

    def ids_in(self, vocabulary: pa.Array) -> np.ndarray:
        """Return each word's 1-based index in a lowercase vocabulary, or 0 if it is missing."""
        return pc.index_in(self.lowered, vocabulary).fill_null(-1).to_numpy() + 1

    def hashes(self) -> np.ndarray:
        """Return an unsigned 64-bit hash of each lowercased word."""
        encoded = self.lowered.dictionary_encode()
        distinct_hashes = np.fromiter(
            map(xxh64_intdigest, to_python_list(encoded.dictionary)), np.uint64
        )
        return distinct_hashes[encoded.indices.to_numpy()]

    def byte_spans(self, start_words: np.ndarray, end_words: np.ndarray) -> np.ndarray:
        """Return a row of start and end offsets in `texts.raw` for each half-open word range."""
        return np.column_stack([self.starts[start_words], self.ends[end_words - 1]])


def lengths_to_offsets(lengths: Iterable[int]) -> np.ndarray:
    """Convert lengths to cumulative start offsets, followed by the final end offset."""
    return np.concatenate([[0], np.cumsum(lengths, dtype=np.int64)])


def expand_ranges(starts: np.ndarray, lengths: np.ndarray) -> np.ndarray:
    """Expand the given ranges into a single flat array of integers."""
    offsets = lengths_to_offsets(lengths)
    return np.repeat(starts - offsets[:-1], lengths) + np.arange(offsets[-1])


def find_true_runs(mask: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Return the start and exclusive end index of each run of true values."""
    changes = np.flatnonzero(np.diff(mask, prepend=False, append=False))
    return changes[::2], changes[1::2]


def binary_array(raw: bytes | pa.Buffer, offsets: np.ndarray) -> pa.Array:
    """Build a zero-copy Arrow binary array from a buffer and 64-bit offsets."""
    buffers = [None, pa.py_buffer(offsets), pa.py_buffer(raw)]
    return pa.Array.from_buffers(pa.large_binary(), len(offsets) - 1, buffers)


def concat_pieces(
    pieces: pa.Array, indices: np.ndarray | pa.Array, bounds: np.ndarray
) -> pa.Array:
    """Take the binary `pieces` at `indices` and concatenate each group delimited by `bounds`."""
    _, offsets, raw = pieces.take(indices).buffers()
    return binary_array(raw or b"", np.frombuffer(offsets, np.int64)[bounds])


def to_python_list(array: pa.Array) -> list:
    """Convert a string or binary array to a list; much faster than `to_pylist`."""
    return array.to_numpy(zero_copy_only=False).tolist()


def _sanitise_utf8(raw: bytes) -> bytes:
    return raw if raw.isascii() else raw.decode(errors="replace").encode()
