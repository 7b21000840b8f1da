"""Tests for the token store, using the tokenizers library and direct file reads as references."""

import hashlib
import shutil
import zlib
from functools import cache
from itertools import accumulate

import numpy as np
import pytest
import zstandard
from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.errors import PythonException
from tokenizers import Tokenizer

from packyard.llm import queries
from packyard.llm.texts import Texts
from packyard.llm.token_store import FILE_MAGIC, TokenStore, write_token_store
from packyard.llm.tokenizer import TextTokenizer
from tests.llm.corpus import (
    TOKENIZER_DIR,
    make_edge_case_rows,
    make_documents_df,
    sort_rows,
    generate_text,
)
from tests.llm.test_byte_bpe import EDGE_CASE_TEXT_STRATEGY
from tests.support import get_sample_dir

ROWS = make_edge_case_rows(
    [generate_text(0, 250_000), *(generate_text(seed, 40) for seed in range(1, 600))]
)


@cache
def both_tokenizers(name: str = "byte_bpe_50k") -> tuple[TextTokenizer, Tokenizer]:
    reference_tokenizer = Tokenizer.from_file(str(TOKENIZER_DIR / f"{name}.json"))
    reference_tokenizer.encode_special_tokens = True
    return TextTokenizer(TOKENIZER_DIR / f"{name}.json"), reference_tokenizer


def build_expected_rows(rows, eos_id=0, name="byte_bpe_50k"):
    rows = sorted(rows, key=lambda row: (row[0] is not None, row[0]))
    texts = [text or "" for _, text in rows]
    encodings = both_tokenizers(name)[1].encode_batch(texts, add_special_tokens=False)
    sequences = [[*encoding.ids, eos_id] for encoding in encodings]
    offsets = accumulate(map(len, sequences), initial=0)
    return [
        (doc_id, offset, len(token_ids), token_ids)
        for (doc_id, _), offset, token_ids in zip(rows, offsets, sequences)
    ]


@pytest.fixture(scope="module")
def folder(spark, tmp_path_factory):
    path = tmp_path_factory.mktemp("token store")
    write_token_store(
        make_documents_df(spark, ROWS), str(path), both_tokenizers()[0], 0, shards=5
    )
    return path


@pytest.fixture(scope="module")
def expected():
    return build_expected_rows(ROWS)


@settings(max_examples=300, deadline=None, database=None)
@given(texts=st.lists(EDGE_CASE_TEXT_STRATEGY | st.text(max_size=20), max_size=6))
def test_cached_encoding_matches_reference_tokenizer(texts):
    tokenizer, reference_tokenizer = both_tokenizers()
    expected_ids = [
        reference_tokenizer.encode(text, add_special_tokens=False).ids for text in texts
    ]
    assert tokenizer.encode(Texts.of(texts)).to_pylist() == expected_ids


def test_edge_case_rows_round_trip_with_ordered_offsets(spark, folder, expected):
    assert sort_rows(TokenStore(spark, str(folder)).read().collect()) == sort_rows(
        expected
    )


def test_reads_individual_documents_by_offset(spark, folder, expected):
    expected_rows = [expected[n] for n in (3, 4, 9, 400)]
    actual_df = TokenStore(spark, str(folder)).read(
        [row[0] for row in expected_rows] + [7]
    )
    assert sort_rows(actual_df.collect()) == sort_rows(expected_rows)


def test_shards_contain_all_tokens_in_doc_id_order(folder, expected):
    dictionary = (folder / "dictionary.zstd").read_bytes()
    header = FILE_MAGIC + hashlib.sha256(dictionary).digest()
    shard_contents = [
        path.read_bytes() for path in sorted((folder / "shards").iterdir())
    ]
    assert len(shard_contents) == 5 and all(
        content.startswith(header) for content in shard_contents
    )
    decompressor = zstandard.ZstdDecompressor(zstandard.ZstdCompressionDict(dictionary))
    frames = b"".join(content.removeprefix(header) for content in shard_contents)
    token_bytes = decompressor.stream_reader(frames, read_across_frames=True).read()
    assert np.frombuffer(token_bytes, "<u2").tolist() == [
        token_id for row in expected for token_id in row[3]
    ]


def test_dictionary_improves_compression_of_short_documents(spark, folder, expected):
    short_docs_df = (
        TokenStore(spark, str(folder)).index().filter("n_tokens < 300").select("length")
    )
    baseline_compressor = zstandard.ZstdCompressor(write_checksum=True)
    baseline_size = sum(
        len(baseline_compressor.compress(np.array(row[3], "<u2")))
        for row in expected
        if row[2] < 300
    )
    assert sum(row.length for row in short_docs_df.collect()) < 0.9 * baseline_size


def test_ignores_orphan_shard_from_failed_attempt(spark, folder, expected, tmp_path):
    store_copy = shutil.copytree(folder, tmp_path / "store")
    (store_copy / "shards" / "000002-lost.tokens").write_bytes(FILE_MAGIC)
    assert TokenStore(spark, str(store_copy)).read().count() == len(expected)


def test_detects_dictionary_mismatch(spark, folder, tmp_path):
    # The corruption below is simulated for this test.
    store_copy = shutil.copytree(
        folder, tmp_path / "store", ignore=shutil.ignore_patterns("*.crc")
    )
    shard = min((store_copy / "shards").iterdir())
    shard.write_bytes(
        FILE_MAGIC + bytes(32) + shard.read_bytes()[len(FILE_MAGIC) + 32 :]
    )
    with pytest.raises(PythonException, match="another dictionary"):
        TokenStore(spark, str(store_copy)).read().collect()
    (store_copy / "dictionary.zstd").write_bytes(b"other")
    with pytest.raises(ValueError, match="not the one"):
        TokenStore(spark, str(store_copy))


def test_write_fails_if_store_exists(spark, folder):
    with pytest.raises(FileExistsError):
        write_token_store(
            make_documents_df(spark, []), str(folder), both_tokenizers()[0], 0
        )


@pytest.mark.parametrize("rows", [[], [(1, None)], [(2, "Two  Words"), (1, "one")]])
def test_small_inputs_round_trip_with_32_bit_ids_and_word_bpe(spark, tmp_path, rows):
    tokenizer = both_tokenizers("word_bpe_49k")[0]
    store = write_token_store(
        make_documents_df(spark, rows), str(tmp_path), tokenizer, 70_000, shards=2
    )
    assert store.manifest["id_bytes"] == 4
    assert sort_rows(store.read().collect()) == sort_rows(
        build_expected_rows(rows, 70_000, "word_bpe_49k")
    )


def test_query_checksums_match_reference_tokenizer(spark):
    source_dir = get_sample_dir("sf0.001")
    rows = (
        queries.read_table(spark, source_dir, "documents")
        .select("doc_id", "text")
        .collect()
    )
    expected_rows = [
        (*row[:3], zlib.crc32(np.array(row[3], "<u4")))
        for row in build_expected_rows(rows)
    ]
    assert sort_rows(
        queries.stored_token_ids(spark, source_dir).collect()
    ) == sort_rows(expected_rows)
