"""Sharded binary storage for token ids, with random access by document.

Each document is one zstandard frame. Short id arrays compress poorly on their own, so all frames
share a dictionary trained on such arrays. A store is a folder containing:

    dictionary.zstd   the shared dictionary
    shards/*.tokens   magic bytes, the dictionary's SHA-256, then frames in ascending `doc_id` order
    index/            Parquet: each document's shard, file, byte offset, length and token count
    manifest.json     id width, end id, dictionary hash and each shard's token offset; written last

Every task attempt writes a uniquely named shard file, and the index only references the attempt
that Spark commits. Failed or retried tasks therefore cannot corrupt a store.
"""

import hashlib
import json
import re
import uuid
from collections.abc import Collection, Iterator
from dataclasses import dataclass
from functools import cached_property, partial
from itertools import chain

import numpy as np
import pyarrow as pa
import zstandard
from pyarrow.fs import FileSystem, LocalFileSystem
from pyspark import Broadcast
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, octet_length, when

from packyard.llm.chunks import to_id_list_array, packed_ids
from packyard.llm.sampling import hash_sample
from packyard.llm.tasks import (
    Columns,
    iter_bounded_slices,
    map_batches,
    broadcast_model,
    get_shuffle_partitions,
    iter_text_slices,
)
from packyard.llm.texts import Texts, to_python_list, lengths_to_offsets
from packyard.llm.tokenizer import TextTokenizer
from packyard.sources.folders import Folder

FILE_MAGIC = b"packyard-tokens1"
INDEX_SCHEMA = (
    "doc_id long, shard int, file string, offset long, length long, n_tokens long, "
    "start_in_shard long"
)

# The dictionary targets short documents and is trained only on them, which also caps sample size.
SHORT_DOCUMENT_BYTES = 16_384
SAMPLED_IDS_PER_SHARD = 64
_NULL_ID = -(2**63)


@dataclass(frozen=True)
class FrameCodec:
    """Converts each document's token ids to and from a zstandard frame."""

    id_bytes: int
    end_id: int
    dictionary: bytes = b""

    @cached_property
    def header(self) -> bytes:
        """The shard file header: magic bytes followed by the dictionary's SHA-256."""
        return FILE_MAGIC + hashlib.sha256(self.dictionary).digest()

    def serialise(self, ids: pa.Array) -> list[bytes]:
        """Serialise each id list, followed by the end id, as little-endian unsigned integers."""
        end_bytes = self.end_id.to_bytes(self.id_bytes, "little")
        return [
            payload + end_bytes
            for payload in to_python_list(
                packed_ids(ids, np.dtype(f"<u{self.id_bytes}"))
            )
        ]

    def compress(self, ids: pa.Array, level: int) -> list[bytes]:
        """Compress each id list into one checksummed frame."""
        compressor = zstandard.ZstdCompressor(
            level, zstandard.ZstdCompressionDict(self.dictionary), write_checksum=True
        )
        return list(map(compressor.compress, self.serialise(ids)))

    def decompress(self, frames: list[bytes]) -> pa.Array:
        """Decompress each frame into an id list, including the end id."""
        decompressor = zstandard.ZstdDecompressor(
            zstandard.ZstdCompressionDict(self.dictionary)
        )
        payloads = list(map(decompressor.decompress, frames))
        ids = np.frombuffer(b"".join(payloads), f"<u{self.id_bytes}")
        return to_id_list_array(
            ids, lengths_to_offsets(list(map(len, payloads))) // self.id_bytes
        )


class TokenStore:
    """Reader for a completed store. Opening it verifies the dictionary against the manifest."""

    def __init__(self, spark: SparkSession, path: str):
        folder = Folder(spark, path)
        self._spark, self._uri = spark, folder.uri
        self.manifest = json.loads(folder.read_text("manifest.json"))
        dictionary = folder.read_bytes("dictionary.zstd")
        if hashlib.sha256(dictionary).hexdigest() != self.manifest["dictionary_sha256"]:
            raise ValueError(
                f"the dictionary in {path} is not the one it was written with"
            )
        self._format = FrameCodec(
            self.manifest["id_bytes"], self.manifest["end_id"], dictionary
        )

    def index(self) -> DataFrame:
        """Return the index of each document's location in the shard files."""
        return _read_index(self._spark, self._uri)

    def read(
        self, doc_ids: Collection[int] | None = None, packed: bool = False
    ) -> DataFrame:
        """Read `doc_id`, `start`, `n_tokens` and `ids` for the given documents (default: all).

        `start` is the document's token offset within the whole store. Only the requested frames
        are read. With `packed`, `ids` is binary (little-endian uint32) instead of an array.
        """
        index_df = self.index()
        shard_starts = self.manifest["shard_starts"]
        if doc_ids is not None:
            index_df = index_df.filter(col("doc_id").isin(list(doc_ids)))
        partitioned_df = index_df.repartitionById(
            len(shard_starts), "shard"
        ).sortWithinPartitions("offset")
        read_partition = partial(
            _read_shard,
            self._uri,
            broadcast_model(self._spark, (self._format, shard_starts)),
            packed,
        )
        ids_type = "binary" if packed else "array<int>"
        return map_batches(
            partitioned_df,
            read_partition,
            f"doc_id long, start long, n_tokens long, ids {ids_type}",
        )


def write_token_store(
    documents: DataFrame,
    path: str,
    tokenizer: TextTokenizer,
    end_id: int,
    shards: int | None = None,
    dictionary_bytes: int = 65_536,
    sample_size: int = 1_000,
    level: int = 3,
) -> TokenStore:
    """Encode each `text` in full, append `end_id`, and store the ids in ascending `doc_id` order.

    `path` must be new or empty, and accessible to executors through PyArrow. Texts are encoded and
    compressed map-side; only the frames are shuffled, once, into `shards` id ranges (default: the
    number of shuffle partitions). The dictionary is trained on at most `sample_size` documents.

    A null or empty text is stored as just the end id. Rows with a null id sort first, and rows
    with duplicate ids are all stored, ordered by their frame bytes. Other columns are ignored,
    and empty input produces a valid, empty store.
    """
    spark = documents.sparkSession
    folder = Folder(spark, path)
    if folder.names():
        raise FileExistsError(path)
    df = documents.selectExpr("bigint(doc_id) AS doc_id", "string(text) AS text")
    shards = shards or get_shuffle_partitions(spark)

    base_codec = FrameCodec(
        2 if max(tokenizer.highest_id, end_id) < 2**16 else 4, end_id
    )
    samples = base_codec.serialise(
        tokenizer.encode(_sample_short_texts(df, sample_size))
    )
    codec = FrameCodec(
        base_codec.id_bytes, end_id, train_dictionary(samples, dictionary_bytes)
    )
    shared = broadcast_model(
        spark, (tokenizer, codec, _compute_shard_bounds(df, shards))
    )

    frame_schema = "doc_id long, shard int, n_tokens long, frame binary"
    frames_df = map_batches(df, partial(_encode_frames, shared, level), frame_schema)
    sorted_df = frames_df.repartitionById(shards, "shard").sortWithinPartitions(
        "doc_id", "frame"
    )
    index_df = map_batches(
        sorted_df, partial(_write_shard, folder.uri, codec.header), INDEX_SCHEMA
    )
    index_df.write.parquet(f"{folder.uri}/index")

    tokens_by_shard = dict(
        _read_index(spark, folder.uri).groupBy("shard").sum("n_tokens").collect()
    )
    *shard_starts, n_tokens = lengths_to_offsets(
        [tokens_by_shard.get(shard, 0) for shard in range(shards)]
    ).tolist()
    manifest = {
        "id_bytes": codec.id_bytes,
        "end_id": end_id,
        "n_tokens": n_tokens,
        "tokenizer_sha256": hashlib.sha256(tokenizer.definition.encode()).hexdigest(),
        "dictionary_sha256": hashlib.sha256(codec.dictionary).hexdigest(),
        "shard_starts": shard_starts,
    }
    folder.create_bytes("dictionary.zstd", codec.dictionary)
    folder.create_text("manifest.json", json.dumps(manifest))
    return TokenStore(spark, path)


def train_dictionary(samples: list[bytes], max_bytes: int) -> bytes:
    """Train a zstandard dictionary of at most `max_bytes` bytes.

    Falls back to the concatenated raw samples if there are too few to train on.
    """
    try:
        return zstandard.train_dictionary(max_bytes, samples, k=64, d=6).as_bytes()
    except zstandard.ZstdError:
        return b"".join(samples)[:max_bytes]


def _sample_short_texts(df: DataFrame, sample_size: int) -> Texts:
    short_text = when(octet_length("text") <= SHORT_DOCUMENT_BYTES, col("text"))
    sample = hash_sample(
        df.withColumn("text", short_text), "doc_id", sample_size
    ).collect()
    return Texts.of([row.text for row in sample if row.text])


def _compute_shard_bounds(df: DataFrame, shards: int) -> np.ndarray:
    """Return the lower `doc_id` bound of every shard except the first, from a sample of ids.

    Spark's range partitioning is avoided because its sampling pass would encode all texts twice.
    """
    ids_df = df.select("doc_id").dropna()
    sampled_ids = np.sort(
        hash_sample(ids_df, "doc_id", SAMPLED_IDS_PER_SHARD * shards).toArrow()[
            "doc_id"
        ]
    )
    return (
        sampled_ids[np.arange(1, shards) * len(sampled_ids) // shards]
        if len(sampled_ids)
        else sampled_ids
    )


def _encode_frames(
    shared: Broadcast, level: int, batches: Iterator[pa.RecordBatch]
) -> Iterator[Columns]:
    tokenizer, codec, shard_bounds = shared.value
    for batch in batches:
        shard_ids = np.searchsorted(
            shard_bounds, batch["doc_id"].fill_null(_NULL_ID).to_numpy(), "right"
        )
        for row_slice, texts in iter_text_slices(batch["text"]):
            ids = tokenizer.encode(texts)
            token_counts = ids.value_lengths().to_numpy() + 1
            yield batch["doc_id"][row_slice], shard_ids[
                row_slice
            ], token_counts, codec.compress(ids, level)


def _write_shard(
    uri: str, header: bytes, batches: Iterator[pa.RecordBatch]
) -> Iterator[Columns]:
    first_batch = next(batches, None)
    if first_batch is None:
        return
    fs, shard_dir = _resolve_shard_dir(uri)
    fs.create_dir(shard_dir)
    file_name = f"{first_batch['shard'][0].as_py():06d}-{uuid.uuid4().hex}.tokens"
    tokens_written = 0
    with fs.open_output_stream(
        f"{shard_dir}/{file_name}", buffer_size=1 << 20
    ) as stream:
        stream.write(header)
        for batch in chain([first_batch], batches):
            frames, token_counts = (
                to_python_list(batch["frame"]),
                batch["n_tokens"].to_numpy(),
            )
            offsets = stream.tell() + lengths_to_offsets(list(map(len, frames)))
            token_starts = tokens_written + lengths_to_offsets(token_counts)
            tokens_written = token_starts[-1]
            stream.writelines(frames)
            location_columns = [file_name] * len(frames), offsets[:-1], np.diff(offsets)
            yield batch["doc_id"], batch[
                "shard"
            ], *location_columns, token_counts, token_starts[:-1]


def _read_shard(
    uri: str, shared: Broadcast, packed: bool, batches: Iterator[pa.RecordBatch]
) -> Iterator[Columns]:
    codec, shard_starts = shared.value
    fs, shard_dir = _resolve_shard_dir(uri)
    for batch in batches:
        file_name = batch["file"][0].as_py()
        shard = batch["shard"][0].as_py()
        with fs.open_input_file(f"{shard_dir}/{file_name}") as file:
            if file.read(len(codec.header)) != codec.header:
                raise ValueError(f"{file_name} was written with another dictionary")
            offsets, lengths = batch["offset"].to_numpy(), batch["length"].to_numpy()
            token_starts = batch["start_in_shard"].to_numpy() + shard_starts[shard]
            for row_slice in iter_bounded_slices(lengths):
                ids = codec.decompress(
                    _read_frames(file, offsets[row_slice], lengths[row_slice])
                )
                ids_column = packed_ids(ids) if packed else ids
                yield batch["doc_id"][row_slice], token_starts[
                    row_slice
                ], ids.value_lengths(), ids_column


def _read_frames(
    file: pa.NativeFile, offsets: np.ndarray, lengths: np.ndarray
) -> list[bytes]:
    """Read frames at ascending offsets, coalescing adjacent frames into a single read."""
    gaps = np.flatnonzero(offsets[1:] != (offsets + lengths)[:-1]) + 1
    frames = []
    for run_offsets, run_lengths in zip(
        np.split(offsets, gaps), np.split(lengths, gaps)
    ):
        bounds = lengths_to_offsets(run_lengths).tolist()
        raw = file.read_at(bounds[-1], run_offsets[0])
        frames += [raw[start:end] for start, end in zip(bounds, bounds[1:])]
    return frames


def _read_index(spark: SparkSession, uri: str) -> DataFrame:
    return spark.read.schema(INDEX_SCHEMA).parquet(f"{uri}/index")


def _resolve_shard_dir(uri: str) -> tuple[FileSystem, str]:
    """Resolve a store's Hadoop URI to a PyArrow filesystem and shard directory path."""
    if uri.startswith("file:"):
        return LocalFileSystem(), f"{uri.removeprefix('file:')}/shards"
    return FileSystem.from_uri(re.sub("^s3a:", "s3:", f"{uri}/shards"))
