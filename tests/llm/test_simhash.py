"""Tests for SimHash near-duplicate grouping against a brute-force pairwise comparison."""

import random
import re
from collections import Counter

import numpy as np
import pytest
from xxhash import xxh64_intdigest

from packyard.llm import golay, queries
from packyard.llm.simhash import (
    MAX_PAIRWISE_BUCKET_SIZE,
    build_fingerprint_edges,
    near_duplicate_groups,
)
from tests.llm.corpus import (
    make_edge_case_rows,
    make_documents_df,
    sort_rows,
    generate_text,
)
from tests.support import get_sample_dir


def compute_reference_fingerprint(text, shingle_size=3):
    words = re.findall(rb"[^\x20\x09-\x0D]+", (text or "").encode().lower())
    shingles = [
        b" ".join(words[n : n + shingle_size])
        for n in range(max(len(words) - shingle_size, 0) + 1)
    ]
    hashes = np.array(
        [xxh64_intdigest(shingle, 42) for shingle in shingles if shingle], np.uint64
    )
    return sum(
        1 << bit for bit in range(64) if 2 * (hashes >> bit & 1).sum() > len(hashes)
    )


def to_signed_int64(values):
    return np.array(list(values), np.uint64).view(np.int64)


def find_connected_components(nodes, edges):
    """Map each node to the smallest node in its connected component, using union-find."""
    parent = {node: node for node in nodes}

    def find_root(node):
        while parent[node] != node:
            node = parent[node]
        return node

    for edge in edges:
        low, high = sorted(map(find_root, edge))
        parent[high] = low
    return {node: find_root(node) for node in nodes}


def find_close_pairs(fingerprints, max_distance):
    unsigned = fingerprints.view(np.uint64)
    left, right = np.nonzero(
        np.bitwise_count(unsigned[:, None] ^ unsigned) <= max_distance
    )
    return list(zip(fingerprints[left].tolist(), fingerprints[right].tolist()))


def brute_force_simhash_dedup(rows, shingle_size=3, max_distance=2):
    fingerprints = to_signed_int64(
        compute_reference_fingerprint(text, shingle_size) for _, text in rows
    )
    components = find_connected_components(
        fingerprints.tolist(), find_close_pairs(fingerprints, max_distance)
    )
    docs = [
        (doc_id, fingerprint, components[fingerprint])
        for (doc_id, _), fingerprint in zip(rows, fingerprints.tolist())
    ]
    for doc_id, fingerprint, component in docs:
        member_ids = [
            other_id
            for other_id, _, other_component in docs
            if other_component == component
        ]
        min_id = min(set(member_ids) - {None}, default=None)
        yield doc_id, fingerprint, min_id, len(member_ids), doc_id == min_id


def test_golay_code_is_perfect():
    error_patterns = golay.bit_patterns(golay.WORD_BITS, golay.COVERING_RADIUS)
    assert sorted(golay.compute_syndromes(error_patterns)) == list(
        range(2**golay.CHECK_BITS)
    )


@pytest.mark.parametrize("distance", range(golay.MAX_DISTANCE + 1))
def test_close_fingerprints_share_a_key(distance):
    rng = np.random.default_rng(distance)
    flip_masks = golay.bit_patterns(64, min(distance, 2))
    flip_masks = flip_masks ^ rng.choice(
        golay.bit_patterns(64, max(distance - 2, 0)), len(flip_masks)
    )
    for centre in [0, -1, *rng.integers(-(2**63), 2**63, 6)]:
        _, centre_keys = golay.fuzzy_keys(np.array([centre]), distance)
        indices, keys = golay.fuzzy_keys(centre ^ flip_masks, distance)
        assert len(set(indices[np.isin(keys, centre_keys)])) == len(flip_masks)


def test_random_fingerprints_have_bounded_key_count_and_no_collisions():
    fingerprints = np.random.default_rng(0).integers(-(2**63), 2**63, 20_000)
    indices, keys = golay.fuzzy_keys(fingerprints, 2)
    assert np.bincount(indices).max() == 33 and len(np.unique(keys)) == len(keys)


@pytest.mark.parametrize("distance", [1, 2, 3])
def test_edges_match_brute_force_components_with_oversized_buckets(spark, distance):
    rng = random.Random(distance)

    def generate_cluster(num_samples, num_bits, num_flips):
        centre = rng.getrandbits(64)
        variable_bits = [63, *rng.sample(range(63), num_bits)]
        return {
            centre ^ sum(1 << bit for bit in rng.sample(variable_bits, num_flips))
            for _ in range(num_samples)
        }

    small_clusters = [
        generate_cluster(4, 5, 2) | generate_cluster(2, 1, 1) for _ in range(60)
    ]
    fingerprints = to_signed_int64(
        set().union(
            range(200),
            generate_cluster(300, 12, 3),
            generate_cluster(200, 30, 4),
            *small_clusters,
        )
    )
    assert (
        max(Counter(golay.fuzzy_keys(fingerprints, distance)[1]).values())
        > MAX_PAIRWISE_BUCKET_SIZE
    )
    fingerprints_df = spark.createDataFrame(
        [(fingerprint,) for fingerprint in fingerprints.tolist()], "fingerprint long"
    )
    edges = sort_rows(build_fingerprint_edges(fingerprints_df, distance).collect())
    close_pairs = find_close_pairs(fingerprints, distance)
    assert set(edges) <= set(close_pairs)
    assert find_connected_components(
        fingerprints.tolist(), edges
    ) == find_connected_components(fingerprints.tolist(), close_pairs)


@pytest.mark.parametrize("size, distance", [(3, 2), (5, 0)])
def test_groups_match_brute_force_on_edge_cases_without_broadcast_joins(
    spark, configure, size, distance
):
    configure({"spark.sql.autoBroadcastJoinThreshold": "-1"})
    long_text = generate_text(0, 200_000)
    near_duplicates = [
        f"{generate_text(seed % 5, 600)} {generate_text(seed, seed % 4)}"
        for seed in range(5, 125)
    ]
    rows = make_edge_case_rows(
        [
            long_text,
            f"{long_text} more",
            "two words",
            "TWO\nwords",
            *near_duplicates,
            *["same"] * 60,
        ]
    )
    actual_df = near_duplicate_groups(
        make_documents_df(spark, rows), size, distance
    ).drop("text_hash")
    assert sort_rows(actual_df.collect()) == sort_rows(
        brute_force_simhash_dedup(rows, size, distance)
    )


def test_empty_input_returns_no_rows(spark):
    assert near_duplicate_groups(make_documents_df(spark, [])).collect() == []


def test_query_matches_brute_force(spark):
    source_dir = get_sample_dir("sf0.01")
    rows = (
        queries.read_table(spark, source_dir, "documents")
        .select("doc_id", "text")
        .collect()
    )
    expected = [
        (doc_id, f"{fingerprint % 2**64:016x}", min_id)
        for doc_id, fingerprint, min_id, *_ in brute_force_simhash_dedup(rows)
    ]
    assert sort_rows(
        queries.simhash_components(spark, source_dir).collect()
    ) == sort_rows(expected)
