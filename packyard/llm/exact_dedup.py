"""Incremental exact deduplication for a corpus ingested in batches.

Two texts are duplicates if they are identical after removing ASCII whitespace. Each batch is
committed as an immutable snapshot with binary fuse filters over its digests. A new batch's digests
are probed against the filters of earlier snapshots, and only the positives are joined to those
snapshots' exact buckets. Digests that repeat within the batch are grouped separately. Only
documents that share a bucket are re-read and compared byte for byte, so a hash collision never
produces a false duplicate.

A snapshot directory contains three Parquet tables, none of which stores the text:

    members/   each document's id, text hash, SHA-256, and `key`, the digest's first 60 bits
    buckets/   the document count for each key
    filters/   one filter per key shard

Filters grow with the corpus, so they are never broadcast. Keys are shuffled to the task that holds
their shard's filter instead.
"""

import json
import math
from collections.abc import Sequence
from functools import reduce

import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    col,
    count,
    explode,
    expr,
    length,
    lit,
    lower,
    pmod,
    replace,
    sha2,
    unhex,
    xxhash64,
)

from packyard.llm.fuse_filter import FuseFilter
from packyard.llm.selection import TEXT_HASH_SQL, prefilter_by_keys
from packyard.llm.tasks import distribute_package, get_shuffle_partitions
from packyard.llm.texts import WHITE_SPACE
from packyard.operators.joins import lookup
from packyard.sources.folders import (
    Folder,
    materialize,
    create_scratch_folder,
    write_and_read,
)

KEY_HEX_DIGITS = 15

# Target keys per task when building or probing a filter. Keys are uniform hashes, so there is no
# skew to allow for.
KEYS_PER_TASK = 1_000_000

_SCHEMAS = {
    "members": "doc_id long, text_hash long, key long, digest binary",
    "buckets": "key long, copies long",
    "filters": "shard long, seed long, segment_length long, fingerprints binary",
}


class Snapshot:
    """A committed batch: its `documents`, which must never change, and their index directory."""

    def __init__(self, documents: DataFrame, path: str):
        spark = documents.sparkSession
        manifest = json.loads(Folder(spark, path).read_text("manifest.json"))
        self.documents = _select_id_and_text(documents)
        self.keys = manifest["keys"]
        self.shards = manifest["shards"]
        self.members, self.buckets, self.filters = (
            spark.read.schema(schema).parquet(f"{path}/{name}")
            for name, schema in _SCHEMAS.items()
        )

    def screen(self, batch: "Snapshot") -> DataFrame:
        """Return each `key` of `batch` that this snapshot may contain, reading only its filters."""
        distribute_package(self.filters.sparkSession)
        # Replicate each filter across several tasks when the batch is larger than the snapshot.
        num_replicas = max(1, math.ceil(batch.keys / (self.shards * KEYS_PER_TASK)))
        num_tasks = self.shards * num_replicas
        filters = self.filters.withColumn(
            "task", expr(f"explode(sequence(shard, {num_tasks - 1}, {self.shards}))")
        )
        keys = batch.buckets.selectExpr("key", f"key % {num_tasks} AS task")
        return (
            keys.groupBy("task")
            .cogroup(filters.groupBy("task"))
            .applyInArrow(_probe_shard_filter, "key long")
        )


def write_snapshot(documents: DataFrame, path: str) -> Snapshot:
    """Index a batch into a new directory and return its snapshot.

    The manifest is written last, so a failed run never commits a partial snapshot.
    """
    spark = documents.sparkSession
    distribute_package(spark)
    digests = _compute_digests(_select_id_and_text(documents)).drop(
        "code_points", "content"
    )
    members = write_and_read(digests, f"{path}/members")
    key_counts = members.groupBy("key").agg(count("*").alias("copies"))
    buckets = write_and_read(key_counts, f"{path}/buckets")

    num_keys = buckets.count()
    num_shards = max(get_shuffle_partitions(spark), math.ceil(num_keys / KEYS_PER_TASK))
    keys_by_shard = buckets.selectExpr("key", f"key % {num_shards} AS shard").groupBy(
        "shard"
    )
    keys_by_shard.applyInArrow(_build_shard_filter, _SCHEMAS["filters"]).write.parquet(
        f"{path}/filters"
    )
    Folder(spark, path).create_text(
        "manifest.json", json.dumps({"keys": num_keys, "shards": num_shards})
    )
    return Snapshot(documents, path)


def find_duplicates(
    new_snapshots: Sequence[Snapshot], previous_snapshots: Sequence[Snapshot] = ()
) -> DataFrame:
    """Return a deduplication result for each new row, and an updated one for affected older rows.

    Within a duplicate group, the text with the most code points (including whitespace) is kept,
    with ties broken by the smallest `doc_id`. The output columns are `doc_id`, `keep_id`,
    `group_size`, `kept`, `text_hash` (used by `filter_kept_documents` to identify the row), and
    `text_sha256` (the digest of the text without whitespace).
    """
    candidate_key_dfs = []
    snapshots = list(previous_snapshots)
    for batch in new_snapshots:
        candidate_key_dfs.append(batch.buckets.filter("copies > 1").select("key"))
        for snapshot in snapshots:
            positives = materialize(snapshot.screen(batch), "positives")
            prefiltered_keys = prefilter_by_keys(
                snapshot.buckets.select("key"), positives, "key"
            )
            candidate_key_dfs.append(
                prefiltered_keys.join(positives, "key", "left_semi")
            )
        snapshots.append(batch)
    shared_keys = materialize(_union_all(candidate_key_dfs).distinct(), "shared-keys")

    unique_members = lookup(
        _union_all([batch.members for batch in new_snapshots]),
        shared_keys,
        "key",
        how="left_anti",
    )
    candidate_members = lookup(
        _union_all([s.members for s in snapshots]), shared_keys, "key", how="left_semi"
    )
    candidate_docs = prefilter_by_keys(
        _union_all([s.documents for s in snapshots]), candidate_members, "doc_id"
    )
    candidate_results = _deduplicate_by_content(
        lookup(_compute_digests(candidate_docs), shared_keys, "key", how="left_semi")
    )
    return (
        candidate_results.union(
            unique_members.selectExpr(
                "doc_id", "doc_id", "1L", "true", "text_hash", "digest"
            )
        )
        .withColumn("text_sha256", lower(F.hex("digest")))
        .drop("digest")
    )


def exact_duplicates(documents: DataFrame, batches: int = 2) -> DataFrame:
    """Run `find_duplicates` on a whole corpus, hash-partitioned into `batches` ingested in order.

    Every row belongs to exactly one batch, and the result does not depend on the batch count.

    Null text is treated as empty, and texts are compared in full regardless of length. Every row
    gets a result and counts towards its group's size. Ties on length and id are broken by the
    smallest `text_hash`, so a group keeps multiple rows only if they have the same id and text. At
    equal length, null ids rank last. Other columns are ignored, and empty input gives empty output.
    """
    scratch_dir = create_scratch_folder(documents.sparkSession, "snapshots")
    df = _select_id_and_text(documents)
    batch_id = pmod(xxhash64("doc_id"), lit(batches))
    return find_duplicates(
        [
            write_snapshot(df.filter(batch_id == n), f"{scratch_dir}/{n}")
            for n in range(batches)
        ]
    )


def _deduplicate_by_content(candidates: DataFrame) -> DataFrame:
    """Find duplicates by comparing full texts, with partial aggregation before the shuffle."""
    rank_expr = "struct(-code_points AS shortness, isnull(doc_id) AS unnamed, doc_id, text_hash) AS rank"
    ranked = materialize(
        candidates.selectExpr("doc_id", "key", "digest", "content", rank_expr),
        "suspects",
    )
    groups = ranked.groupBy("key", col("content").alias("group_content")).agg(
        F.min("rank").alias("best"), count("*").alias("group_size")
    )
    return (
        lookup(ranked, groups, "key", how="inner")
        .filter("content = group_content")
        .selectExpr(
            "doc_id",
            "best.doc_id AS keep_id",
            "group_size",
            "rank = best AS kept",
            "rank.text_hash",
            "digest",
        )
    )


def _compute_digests(documents: DataFrame) -> DataFrame:
    rank_columns = expr(TEXT_HASH_SQL).alias("text_hash"), length("text").alias(
        "code_points"
    )
    # Wrap the hash in a generator (explode) so the optimizer does not duplicate the expression in
    # inferred filters.
    return (
        documents.select("doc_id", *rank_columns, _content("text"))
        .withColumn("sha256", explode(array(sha2("content", 256))))
        .withColumn(
            "key", expr(f"bigint(conv(left(sha256, {KEY_HEX_DIGITS}), 16, 10))")
        )
        .withColumn("digest", unhex("sha256"))
        .drop("sha256")
    )


def _content(text: str) -> Column:
    """Remove whitespace from a column. Literal replacement is several times faster than a regex."""
    content = col(text)
    for character in WHITE_SPACE.decode():
        content = replace(content, lit(character))
    return content.alias("content")


def _select_id_and_text(documents: DataFrame) -> DataFrame:
    return documents.selectExpr(
        "bigint(doc_id) AS doc_id", "coalesce(string(text), '') AS text"
    )


def _union_all(dfs: Sequence[DataFrame]) -> DataFrame:
    return reduce(DataFrame.union, dfs)


def _build_shard_filter(shard: pa.Table) -> pa.Table:
    fuse_filter = FuseFilter.of(shard["key"].to_numpy())
    return pa.Table.from_pylist(
        [{"shard": shard["shard"][0].as_py(), **vars(fuse_filter)}]
    )


def _probe_shard_filter(keys: pa.Table, filters: pa.Table) -> pa.Table:
    if filters.num_rows == 0:
        return keys.select(["key"]).slice(0, 0)
    (filter_fields,) = filters.drop_columns(["shard", "task"]).to_pylist()
    return keys.select(["key"]).filter(
        FuseFilter(**filter_fields).may_contain(keys["key"].to_numpy())
    )
