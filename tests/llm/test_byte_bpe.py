"""Tests for sentencepiece-backed byte-level BPE: parity with tiktoken and round trips."""

import base64
import hashlib
from functools import cache

import numpy as np
import pyarrow as pa
import pytest
import tiktoken
from hypothesis import given, settings
from hypothesis import strategies as st

from packyard.llm import byte_bpe, chunks, queries
from packyard.llm.byte_bpe import (
    SPLIT_PATTERN,
    ByteBpe,
    decode_documents,
    encode_documents,
)
from packyard.llm.texts import Texts
from tests.llm.corpus import (
    EDGE_CASE_TEXTS,
    TOKENIZER_DIR,
    make_edge_case_rows,
    make_documents_df,
    sort_rows,
    generate_text,
)
from tests.support import get_query_plan, get_sample_dir

SINGLE_BYTES = [bytes([byte]) for byte in range(256)]
EDGE_CASE_TEXT_STRATEGY = st.text(
    " \n\r\t\x1c\u00a0\u0085\u2003\u3000'.,!sStdlre19é©à€漢🙂\x00", max_size=40
)


@cache
def both_encoders(name: str = "byte_bpe_50k") -> tuple[ByteBpe, tiktoken.Encoding]:
    path = TOKENIZER_DIR / f"{name}.tiktoken"
    lines = map(bytes.split, path.read_bytes().splitlines())
    ranks = {base64.b64decode(token): int(rank) for token, rank in lines}
    reference = tiktoken.Encoding(
        name, pat_str=SPLIT_PATTERN, mergeable_ranks=ranks, special_tokens={}
    )
    return ByteBpe.from_rank_file(path), reference


@pytest.mark.parametrize("name", ["byte_bpe_50k", "byte_bpe_multi_50k"])
@settings(max_examples=300, deadline=None, database=None)
@given(texts=st.lists(EDGE_CASE_TEXT_STRATEGY, max_size=6))
def test_token_ids_match_tiktoken_at_split_boundaries(name, texts):
    tokenizer, reference = both_encoders(name)
    ids = tokenizer.encode(Texts.of(texts))
    assert ids.to_pylist() == [reference.encode_ordinary(text) for text in texts]
    assert tokenizer.decode(ids).to_pylist() == [text.encode() for text in texts]


@pytest.mark.parametrize("kind, example", [(r"\p{L}", "a"), (r"\p{N}", "1")])
def test_unicode_classes_match_tiktoken_for_all_code_points(kind, example):
    characters = [
        chr(code_point)
        for code_point in range(0x110000)
        if not 0xD800 <= code_point < 0xE000
    ]
    ranks = {token: rank for rank, token in enumerate(SINGLE_BYTES)}
    matcher = tiktoken.Encoding(
        kind, pat_str=kind, mergeable_ranks=ranks, special_tokens={}
    )
    same_class_chars = [
        char for char in characters if len(byte_bpe.pre_tokens(example + char)) == 1
    ]
    assert set(same_class_chars) == set(
        matcher.decode(matcher.encode_ordinary("".join(characters)))
    )


def test_contractions_after_recent_unicode_characters_match_tiktoken():
    tokenizer, reference = both_encoders()
    text = "a\ua7ce's 1\U00011de0'll \U000323b0've"
    assert tokenizer.encode(Texts.of([text])).to_pylist() == [
        reference.encode_ordinary(text)
    ]


def test_small_cache_does_not_change_token_ids(monkeypatch):
    monkeypatch.setattr(chunks, "SLOT_BITS", 3)
    monkeypatch.setattr(chunks, "POOL_IDS", 700)
    tokenizer = ByteBpe.from_rank_file(TOKENIZER_DIR / "byte_bpe_50k.tiktoken")
    for text in [
        *(generate_text(seed, 60) for seed in range(20)),
        *EDGE_CASE_TEXTS[1:],
    ]:
        expected = both_encoders()[1].encode_ordinary(text)
        assert tokenizer.encode(Texts.of([text])).to_pylist() == [expected]


def test_lowest_rank_merges_first_and_exact_token_match_skips_merging():
    tokenizer = ByteBpe([*SINGLE_BYTES, b"bc", b"ab", b"aa", b"xyz"])
    ids = tokenizer.encode(Texts.of(["abc", "aaa", "xyz", "xyzx"])).to_pylist()
    assert ids == [[ord("a"), 256], [258, ord("a")], [259], list(b"xyzx")]


def test_rejects_vocabulary_with_missing_single_bytes():
    with pytest.raises(ValueError, match="256 single bytes"):
        ByteBpe(SINGLE_BYTES[1:])


def test_invalid_utf8_decodes_to_replacement_character():
    assert list(Texts.of(pa.array([b"a\xffb", None]))) == ["a\ufffdb", ""]


def test_edge_case_rows_round_trip(spark):
    tokenizer, reference = both_encoders()
    rows = make_edge_case_rows([generate_text(1, 300_000)])
    encoded = encode_documents(make_documents_df(spark, rows), tokenizer)
    expected = [
        (doc_id, len(ids), ids)
        for doc_id, text in rows
        for ids in [reference.encode_ordinary(text or "")]
    ]
    assert sort_rows(encoded.collect()) == sort_rows(expected)
    decoded = decode_documents(encoded, tokenizer)
    assert sort_rows(decoded.collect()) == sort_rows(
        (doc_id, (text or "").encode()) for doc_id, text in rows
    )
    assert "Exchange" not in get_query_plan(decoded)


def test_invalid_ids_decode_to_null_and_null_array_to_empty_bytes(spark):
    rows = [
        (1, None),
        (2, [97, 0xC3]),
        (3, [97, 256]),
        (4, [-1]),
        (5, [None]),
        (6, [98]),
    ]
    encoded = spark.createDataFrame(rows, "doc_id long, ids array<int>").coalesce(1)
    decoded = dict(decode_documents(encoded, ByteBpe(SINGLE_BYTES)).collect())
    assert decoded == {1: b"", 2: b"a\xc3", 3: None, 4: None, 5: None, 6: b"b"}


def test_empty_input_returns_no_rows(spark):
    tokenizer = ByteBpe(SINGLE_BYTES)
    encoded = encode_documents(make_documents_df(spark, []), tokenizer)
    assert decode_documents(encoded, tokenizer).collect() == []


def test_query_digests_match_tiktoken(spark):
    source_dir = get_sample_dir("sf0.001")
    expected = []
    for row in queries.read_table(spark, source_dir, "documents").collect():
        ids = np.array(both_encoders()[1].encode_ordinary(row.text), "<u4")
        digests = [
            hashlib.sha256(payload).hexdigest() for payload in (ids, row.text.encode())
        ]
        expected.append((row.doc_id, len(ids), *digests))
    assert sort_rows(
        queries.byte_bpe_round_trip(spark, source_dir).collect()
    ) == sort_rows(expected)
