"""Near-duplicate detection with SimHash (Charikar, 2002), using Golay-code keys for blocking.

Texts are read once to compute fingerprints; after that only 64-bit values are shuffled.
Fingerprints are deduplicated before the search, so exact duplicates add no search cost.
"""

from collections.abc import Iterator
from itertools import repeat

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, count, expr
from xxhash import xxh64_intdigest

from packyard.llm.golay import MAX_DISTANCE, bit_patterns, fuzzy_keys
from packyard.llm.selection import TEXT_HASH_SQL
from packyard.llm.tasks import Columns, map_batches, map_texts
from packyard.llm.texts import Texts
from packyard.operators.graph import connected_components
from packyard.operators.joins import lookup
from packyard.sources.folders import materialize

HASH_SEED = 42

# Buckets up to this size are compared pairwise; larger ones are linked by probing bit flips.
MAX_PAIRWISE_BUCKET_SIZE = 16
_SHINGLE_BATCH_SIZE = 1 << 15


def near_duplicate_groups(
    documents: DataFrame, shingle_words: int = 3, max_distance: int = 2
) -> DataFrame:
    """Group documents transitively by fingerprints within Hamming distance `max_distance`.

    Returns each row's `doc_id`, `fingerprint` (a signed long), `component_id` (the smallest
    `doc_id` in its group), `component_size` (a row count), `kept` (whether it has that smallest
    id) and `text_hash`. If several texts in a group share that id, the lowest `text_hash` is kept.

    Texts are never truncated. Null, empty and blank texts have fingerprint zero and are grouped
    like any other. Duplicate rows are all returned and all count towards the size. A row with a
    null id is kept only if every id in its group is null; `component_id` is then null. Other
    columns are ignored, and empty input produces empty output.
    """
    fingerprints = materialize(
        simhash_fingerprints(documents, shingle_words), "fingerprints"
    )
    rank_sql = "struct(isnull(doc_id) AS unnamed, doc_id, text_hash)"
    distinct_fingerprints = fingerprints.groupBy("fingerprint").agg(
        F.min(expr(rank_sql)).alias("rank"), count("*").alias("copies")
    )
    edges = build_fingerprint_edges(
        distinct_fingerprints.select("fingerprint"), max_distance
    )
    components = connected_components(edges).toDF("fingerprint", "component")

    members = materialize(
        distinct_fingerprints.join(components, "fingerprint", "left")
        .filter("copies > 1 OR component IS NOT NULL")
        .withColumn("component", coalesce("component", "fingerprint")),
        "members",
    )
    groups = members.groupBy("component").agg(
        F.min("rank").alias("best"), F.sum("copies").alias("group_size")
    )
    grouped = lookup(
        members.select("fingerprint", "component"), groups, "component", how="inner"
    )
    return lookup(fingerprints, grouped, "fingerprint").selectExpr(
        "doc_id",
        "fingerprint",
        "coalesce(best.doc_id, doc_id) AS component_id",
        "coalesce(group_size, 1L) AS component_size",
        f"best IS NULL OR best = {rank_sql} AS kept",
        "text_hash",
    )


def simhash_fingerprints(documents: DataFrame, shingle_words: int = 3) -> DataFrame:
    """Return `doc_id`, `text_hash` and the SimHash `fingerprint` (a signed long) of each `text`."""
    if shingle_words < 1:
        raise ValueError("a shingle needs at least one word")

    def fingerprint_texts(texts: Texts) -> Columns:
        return [[compute_fingerprint(text, shingle_words) for text in texts.as_bytes()]]

    hashed_df = documents.selectExpr("doc_id", "text", f"{TEXT_HASH_SQL} AS text_hash")
    return map_texts(
        hashed_df, fingerprint_texts, "fingerprint long", keep=["doc_id", "text_hash"]
    )


def compute_fingerprint(text: bytes, shingle_words: int) -> int:
    """Return a text's SimHash: the bits set in more than half of its shingles' XXH64 hashes.

    The text is ASCII-lowercased and split on ASCII whitespace. A shingle is a run of consecutive
    words joined by spaces, and every occurrence counts. A text with fewer than `shingle_words`
    words is treated as a single shingle.
    """
    normalised = b" ".join(text.lower().split())
    if not normalised:
        return 0
    word_starts = np.flatnonzero(
        np.frombuffer(b" %b " % normalised, np.uint8) == ord(" ")
    )
    shingle_size = min(shingle_words, len(word_starts) - 1)
    starts = word_starts[:-shingle_size]
    ends = word_starts[shingle_size:] - 1

    bit_counts = np.zeros(64, np.int64)
    for batch_start in range(0, len(starts), _SHINGLE_BATCH_SIZE):
        batch = slice(batch_start, batch_start + _SHINGLE_BATCH_SIZE)
        shingles = [
            normalised[a:b]
            for a, b in zip(starts[batch].tolist(), ends[batch].tolist())
        ]
        hashes = np.fromiter(map(xxh64_intdigest, shingles, repeat(HASH_SEED)), "<u8")
        bit_counts += (
            np.unpackbits(hashes.view(np.uint8))
            .reshape(-1, 64)
            .sum(axis=0, dtype=np.uint16)
        )
    return int.from_bytes(
        np.packbits(2 * bit_counts > len(starts)), "little", signed=True
    )


def build_fingerprint_edges(fingerprints: DataFrame, max_distance: int) -> DataFrame:
    """Return `source`, `target` edges between fingerprints within Hamming distance `max_distance`.

    The input `fingerprint` values must be distinct. Any two within that distance are connected:
    directly if they share a small bucket, and otherwise through at most one other fingerprint.
    """
    if not 0 <= max_distance <= MAX_DISTANCE:
        raise ValueError(f"the distance must be between 0 and {MAX_DISTANCE} bits")

    def generate_blocking_keys(batches: Iterator[pa.RecordBatch]) -> Iterator[Columns]:
        for batch in batches:
            values = batch["fingerprint"].to_numpy()
            row_indices, keys = fuzzy_keys(values, max_distance)
            yield keys, values[row_indices]

    # A key determines all but a few fingerprint bits, so bucket size is bounded for any corpus.
    bucket_window = Window.partitionBy("key")
    candidates = materialize(
        map_batches(fingerprints, generate_blocking_keys, "key long, fingerprint long")
        .withColumn("members", count("*").over(bucket_window))
        .filter("members > 1"),
        "buckets",
    )
    small_buckets = candidates.filter(col("members") <= MAX_PAIRWISE_BUCKET_SIZE)
    pairs = small_buckets.selectExpr("key", "fingerprint AS source").join(
        small_buckets.selectExpr("key", "fingerprint AS target"), "key"
    )
    large_bucket_members = (
        candidates.filter(col("members") > MAX_PAIRWISE_BUCKET_SIZE)
        .select("fingerprint")
        .distinct()
    )
    return (
        pairs.drop("key")
        .union(_link_via_midpoints(large_bucket_members, max_distance))
        .filter(f"source < target AND bit_count(source ^ target) <= {max_distance}")
    )


def _link_via_midpoints(fingerprints: DataFrame, max_distance: int) -> DataFrame:
    """Link fingerprints within `max_distance` in linear time, regardless of their density.

    Two fingerprints are within the distance if and only if some midpoint is within half of it
    from both, rounded down for one and up for the other. Every fingerprint within the outer radius
    of a midpoint is linked to the smallest one within the inner radius. At a distance of two, at
    most 65 fingerprints can share a midpoint.
    """
    inner_radius = max_distance // 2
    outer_radius = (max_distance + 1) // 2
    masks_sql = ", ".join(f"{mask}L" for mask in bit_patterns(64, outer_radius))
    anchor_sql = f"min(IF(bit_count(flip) <= {inner_radius}, fingerprint, NULL))"
    return fingerprints.selectExpr(
        "fingerprint", f"explode(array({masks_sql})) AS flip"
    ).selectExpr(
        f"{anchor_sql} OVER (PARTITION BY fingerprint ^ flip) AS source",
        "fingerprint AS target",
    )
