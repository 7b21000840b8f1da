"""A broadcastable text encoder loaded from a `tokenizers` definition file."""

import json
from functools import cached_property
from itertools import chain
from pathlib import Path

import numpy as np
import pyarrow as pa
from tokenizers import Tokenizer

from packyard.llm.chunks import ChunkEncoder, to_id_list_array
from packyard.llm.texts import Texts, lengths_to_offsets


class TextTokenizer:
    """Encodes texts in full. Special tokens are never added, and are plain text in the input."""

    def __init__(self, path: str | Path):
        self.definition = Path(path).read_text(encoding="utf-8")

    def __getstate__(self) -> dict[str, str]:
        return {"definition": self.definition}

    @cached_property
    def highest_id(self) -> int:
        """The largest token id in the vocabulary."""
        return max(self._library.get_vocab().values())

    def encode(self, texts: Texts) -> pa.Array:
        """Encode each text as a list of token ids."""
        if self._by_chunks:
            return self._by_chunks(texts)
        ids = [
            self._library.encode(text, add_special_tokens=False).ids for text in texts
        ]
        flat_ids = np.fromiter(chain.from_iterable(ids), np.int32)
        return to_id_list_array(flat_ids, lengths_to_offsets(list(map(len, ids))))

    def _encode_chunks(self, chunks: list[str]) -> tuple[np.ndarray, np.ndarray]:
        (encoding,) = self._library.encode_batch_fast(
            [chunks], is_pretokenized=True, add_special_tokens=False
        )
        ids = np.array(encoding.ids, np.int32)
        chunk_offsets = lengths_to_offsets([len(chunk.encode()) for chunk in chunks])
        return ids, np.diff(
            np.searchsorted(lengths_to_offsets(self._token_bytes[ids]), chunk_offsets)
        )

    @cached_property
    def _library(self) -> Tokenizer:
        tokenizer = Tokenizer.from_str(self.definition)
        tokenizer.encode_special_tokens = True
        tokenizer.no_padding()
        tokenizer.no_truncation()
        return tokenizer

    @cached_property
    def _token_bytes(self) -> np.ndarray:
        """The byte length of each token, by id. Byte-level tokens use one character per byte."""
        vocabulary = self._library.get_vocab()
        lengths = np.zeros(self.highest_id + 1, np.int64)
        lengths[list(vocabulary.values())] = list(map(len, vocabulary))
        return lengths

    @cached_property
    def _by_chunks(self) -> ChunkEncoder | None:
        """A caching chunk encoder for plain byte-level BPE, where it gives the same ids, or None."""
        definition = json.loads(self.definition)
        pre_tokenizer = definition["pre_tokenizer"] or {}
        model = definition["model"]
        is_plain_byte_level_bpe = (
            pre_tokenizer.get("type") == "ByteLevel"
            and pre_tokenizer.get("use_regex", True)
            and not pre_tokenizer["add_prefix_space"]
            and definition["normalizer"] is None
            and all(token["special"] for token in definition["added_tokens"])
            and model.get("type") == "BPE"
            and not any(
                map(
                    model.get,
                    ["dropout", "continuing_subword_prefix", "end_of_word_suffix"],
                )
            )
            and sum(len(token) == 1 for token in model["vocab"]) >= 256
        )
        return ChunkEncoder(self._encode_chunks) if is_plain_byte_level_bpe else None
