"""Byte-level BPE encoding and decoding using a SentencePiece model built from a rank file.

SentencePiece merges the adjacent pair whose merged piece has the highest score, leftmost first.
Mapping each byte to one character, scoring each token by its negative rank and disabling
normalisation makes this equivalent to byte-level BPE. No training is needed: the model is
serialised directly from the vocabulary and broadcast. Encoding and decoding are row-wise and
require no shuffle.

All functions treat null text or null ids as empty, never truncate text, pass `doc_id` through even
if it is null, preserve duplicate rows and ignore other columns. Empty input produces empty output.
"""

import base64
import codecs
import re
import struct
from collections.abc import Iterator, Sequence
from functools import cached_property
from itertools import chain
from pathlib import Path

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import regex
from pyspark.sql import DataFrame
from sentencepiece import SentencePieceProcessor

from packyard.llm.chunks import ChunkEncoder, packed_ids
from packyard.llm.tasks import (
    Columns,
    iter_bounded_slices,
    map_batches,
    map_texts,
    broadcast_model,
)
from packyard.llm.texts import Texts, concat_pieces, lengths_to_offsets

# Pre-tokenization pattern. BPE merges never cross pre-token boundaries.
SPLIT_PATTERN = (
    r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""
)

# Code points that became letters or numbers after Unicode 16. The `regex` package recognises them,
# but tiktoken splits them as symbols, and training ids must match the ids used at inference time.
_POST_UNICODE_16_RANGES = """
    558 58B-58C 88F C5C CDC 208F 209D-209F A7CE-A7CF A7D2 A7D4 A7DD A7E2 A7F1 AB6C-AB6D 107BB-107BF
    10940-10959 10EC5-10EC7 10ED9-10EEE 11B0A 11DB0-11DDB 11DE0-11DE9 11DF1 1246F 12475-1247F
    12550-12686 16EA0-16EB8 16EBB-16ED3 16FF2-16FF6 187F8-187FF 18CD6-18CDA 18D09-18D20 18D80-18DF2
    18E00-19191 191A0-191D2 1B123-1B128 1B168 1D6A6 1DF1F-1DF24 1DF2B-1DF81 1DF90-1DF96 1DFCD-1DFFF
    1E6C0-1E6DE 1E6E0-1E6E2 1E6E4-1E6E5 1E6E7-1E6ED 1E6F0-1E6F4 1E6FE-1E6FF 2B73A-2B73F 2B81E
    2CEA2-2CEAD 323B0-33479 3D000-3FC3F
"""
_POST_UNICODE_16_PATTERN = re.compile(
    re.sub(
        r"\s*(\w+)\s*",
        lambda match: chr(int(match[1], 16)),
        f"[{_POST_UNICODE_16_RANGES}]",
    )
)
_PRE_TOKEN_PATTERN = regex.compile(SPLIT_PATTERN)

# Scores are 32-bit floats, which represent integers exactly only up to this limit.
MAX_TOKENS = 2**24

# Map byte b to U+0100 + b. These are all letters, so SentencePiece leaves them unchanged.
_BYTE_TO_CHAR = "".join(chr(0x100 + byte) for byte in range(256))
_CHAR_TO_BYTE = codecs.charmap_build(_BYTE_TO_CHAR)


class ByteBpe:
    """Byte-level BPE tokenizer that stores rank-ordered tokens as a SentencePiece `model`."""

    def __init__(self, tokens: Sequence[bytes]):
        self.model = serialise_model(tokens)

    @classmethod
    def from_rank_file(cls, path: str | Path) -> "ByteBpe":
        """Load a `.tiktoken` file with one base64 token and its zero-based rank per line."""
        lines = (line.split() for line in Path(path).read_bytes().splitlines() if line)
        ranked_tokens = sorted(
            (int(rank), base64.b64decode(token)) for token, rank in lines
        )
        if [rank for rank, _ in ranked_tokens] != list(range(len(ranked_tokens))):
            raise ValueError(f"the ranks in {path} have gaps or repeats")
        return cls([token for _, token in ranked_tokens])

    def __getstate__(self) -> dict[str, bytes]:
        return {"model": self.model}

    def encode(self, texts: Texts) -> pa.Array:
        """Encode each text as a list of token ids."""
        return self._by_chunks(texts)

    def decode(self, ids: pa.Array) -> pa.Array:
        """Decode each list of token ids to bytes, or to null if it contains an unknown id."""
        flat_ids = ids.flatten().fill_null(-1).to_numpy()
        offsets = lengths_to_offsets(ids.value_lengths().to_numpy())
        is_unknown = (flat_ids < 0) | (flat_ids >= len(self._tokens))
        all_known = np.diff(np.searchsorted(np.flatnonzero(is_unknown), offsets)) == 0
        return pc.if_else(
            all_known,
            concat_pieces(self._tokens, flat_ids * ~is_unknown, offsets),
            None,
        )

    def _encode_chunks(self, chunks: list[str]) -> tuple[np.ndarray, np.ndarray]:
        split_chunks = list(map(pre_tokens, chunks))
        pieces = [
            _to_piece(pre_token.encode())
            for pre_token in chain.from_iterable(split_chunks)
        ]
        merged_ids = self._processor.encode(pieces, num_threads=1)
        # A pre-token in the vocabulary is emitted as one token, even if no merges would produce it.
        ids = list(map(self._whole_pieces.get, pieces, merged_ids))
        offsets = lengths_to_offsets(list(map(len, ids)))[
            lengths_to_offsets(list(map(len, split_chunks)))
        ]
        return np.fromiter(chain.from_iterable(ids), np.int32), np.diff(offsets)

    @cached_property
    def _processor(self) -> SentencePieceProcessor:
        return SentencePieceProcessor(model_proto=self.model)

    @cached_property
    def _whole_pieces(self) -> dict[str, list[int]]:
        pieces = self._processor.id_to_piece(list(range(self._processor.unk_id())))
        return {piece: [rank] for rank, piece in enumerate(pieces)}

    @cached_property
    def _tokens(self) -> pa.Array:
        return pa.array(map(_to_bytes, self._whole_pieces), pa.large_binary())

    @cached_property
    def _by_chunks(self) -> ChunkEncoder:
        return ChunkEncoder(self._encode_chunks)


def encode_documents(documents: DataFrame, tokenizer: ByteBpe) -> DataFrame:
    """Tokenize `text` without special tokens, returning `doc_id`, `n_tokens` and `ids`."""
    broadcast_tokenizer = broadcast_model(documents.sparkSession, tokenizer)

    def encode(texts: Texts) -> Columns:
        ids = broadcast_tokenizer.value.encode(texts)
        return ids.value_lengths(), ids

    return map_texts(documents, encode, "n_tokens long, ids array<int>")


def decode_documents(encoded_df: DataFrame, tokenizer: ByteBpe) -> DataFrame:
    """Decode each `ids` array, returning `doc_id` and the `decoded` bytes.

    The output is binary because a token sequence may end partway through a character. A null or
    out-of-vocabulary id makes that document's result null.
    """
    broadcast_tokenizer = broadcast_model(encoded_df.sparkSession, tokenizer)

    def decode(batches: Iterator[pa.RecordBatch]) -> Iterator[Columns]:
        for batch in batches:
            for row_slice in iter_bounded_slices(
                batch["ids"].value_lengths().to_numpy()
            ):
                yield batch["doc_id"][row_slice], broadcast_tokenizer.value.decode(
                    batch["ids"][row_slice]
                )

    ids_df = encoded_df.selectExpr("doc_id", "coalesce(ids, array()) AS ids")
    return map_batches(ids_df, decode, "doc_id long, decoded binary")


def round_trip_documents(documents: DataFrame, tokenizer: ByteBpe) -> DataFrame:
    """Encode and decode each text in a single pass to validate a tokenizer against a corpus.

    Returns `doc_id`, `n_tokens`, `packed_ids` (little-endian uint32) and the `decoded` bytes.
    """
    broadcast_tokenizer = broadcast_model(documents.sparkSession, tokenizer)

    def round_trip(texts: Texts) -> Columns:
        ids = broadcast_tokenizer.value.encode(texts)
        return (
            ids.value_lengths(),
            packed_ids(ids),
            broadcast_tokenizer.value.decode(ids),
        )

    return map_texts(
        documents, round_trip, "n_tokens long, packed_ids binary, decoded binary"
    )


def pre_tokens(text: str) -> list[str]:
    """Pre-tokenize text with `SPLIT_PATTERN`, using the Unicode 16 letter and number classes."""
    if text.isascii() or not _POST_UNICODE_16_PATTERN.search(text):
        return _PRE_TOKEN_PATTERN.findall(text)
    masked_text = _POST_UNICODE_16_PATTERN.sub("#", text)
    return [
        text[match.start() : match.end()]
        for match in _PRE_TOKEN_PATTERN.finditer(masked_text)
    ]


def serialise_model(tokens: Sequence[bytes]) -> bytes:
    """Serialise the tokens as a SentencePiece BPE model in which each token's id is its rank."""
    if (
        not {bytes([byte]) for byte in range(256)} <= set(tokens)
        or len(tokens) > MAX_TOKENS
    ):
        raise ValueError(
            f"a vocabulary needs all 256 single bytes and at most {MAX_TOKENS} tokens"
        )

    # Field numbers and enum values from SentencePiece's ModelProto.
    pieces, trainer_spec, normalizer_spec = 1, 2, 3
    piece, score, piece_type = 1, 2, 3
    normal, unknown, control = 1, 2, 3
    model_type, bpe = 3, 2
    name = 1
    add_dummy_prefix = 3
    remove_extra_whitespaces = 4
    escape_whitespaces = 5

    # SentencePiece rejects empty pieces and requires an unknown piece.
    entries = [
        (
            {piece: _to_piece(token), score: -float(rank), piece_type: normal}
            if token
            else {piece: "<empty>", piece_type: control}
        )
        for rank, token in enumerate(tokens)
    ]
    entries.append({piece: "<unk>", piece_type: unknown})
    identity_normalizer = {
        name: "identity",
        add_dummy_prefix: False,
        remove_extra_whitespaces: False,
        escape_whitespaces: False,
    }
    encoded_pieces = b"".join(
        _encode_protobuf_message({pieces: entry}) for entry in entries
    )
    return encoded_pieces + _encode_protobuf_message(
        {trainer_spec: {model_type: bpe}, normalizer_spec: identity_normalizer}
    )


def _to_piece(token: bytes) -> str:
    return codecs.charmap_decode(token, "strict", _BYTE_TO_CHAR)[0]


def _to_bytes(piece: str) -> bytes:
    return codecs.charmap_encode(piece, "ignore", _CHAR_TO_BYTE)[0]


def _encode_protobuf_message(fields: dict[int, object]) -> bytes:
    """Encode int, float, string and nested message fields in the protobuf wire format."""
    parts = []
    for field_number, value in fields.items():
        if isinstance(value, int):
            parts += [_encode_varint(field_number << 3), _encode_varint(value)]
        elif isinstance(value, float):
            parts += [_encode_varint(field_number << 3 | 5), struct.pack("<f", value)]
        else:
            payload = (
                value.encode()
                if isinstance(value, str)
                else _encode_protobuf_message(value)
            )
            parts += [
                _encode_varint(field_number << 3 | 2),
                _encode_varint(len(payload)),
                payload,
            ]
    return b"".join(parts)


def _encode_varint(value: int) -> bytes:
    return (
        bytes([value])
        if value < 0x80
        else bytes([value & 0x7F | 0x80]) + _encode_varint(value >> 7)
    )
