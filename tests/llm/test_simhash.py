"""Test SimHash fingerprints, bit-sliced distances and grouping against brute-force references."""

import re
from itertools import combinations
from random import Random

import numpy as np
import pytest
import xxhash

from reviewlake.llm import simhash
from reviewlake.llm.bit_slices import find_close_pairs
from tests.llm.corpus import (
    EDGE_CASE_DOCUMENTS,
    create_documents_df,
    sort_distinct_documents,
    prose,
)
from tests.rows import create_df
from tests.support import assert_same_rows, get_physical_plan, settings, collect_tuples


def reference_simhash(text: str) -> int:
    words = re.findall(
        r"[^ \t-\r]+", re.sub("[A-Z]", lambda match: match[0].lower(), text)
    )
    shingles = [
        " ".join(words[i : i + 3]) for i in range(max(len(words) - 2, bool(words)))
    ]
    hashes = [xxhash.xxh64_intdigest(shingle.encode(), 42) for shingle in shingles]
    bits = sum(
        1 << bit
        for bit in range(64)
        if 2 * sum(h >> bit & 1 for h in hashes) > len(hashes)
    )
    return bits - (bits >> 63 << 64)


def hamming_distance(a: int, b: int) -> int:
    return ((a ^ b) % 2**64).bit_count()


def find_connected_components(nodes: list, edges) -> dict:
    """Map each node to the first node of its connected component, in `nodes` order."""
    roots = {node: node for node in nodes}
    for a, b in edges:
        new_root, old_root = sorted((roots[a], roots[b]), key=nodes.index)
        roots = {
            node: new_root if root == old_root else root for node, root in roots.items()
        }
    return roots


def make_clustered_fingerprints(count: int) -> list[int]:
    rng = Random(count)
    fingerprints = [0, -1, 0x5DEECE66D]
    while len(fingerprints) < count:
        flip_mask = sum(1 << bit for bit in rng.sample(range(63), rng.randint(1, 5)))
        fingerprints.append(rng.choice(fingerprints) ^ flip_mask)
    return list(dict.fromkeys(fingerprints))


@pytest.mark.parametrize("radius", [0, 1, 3, 4, 9])
def test_close_pairs_match_brute_force_per_bucket(radius):
    fingerprints = [7, 7, *make_clustered_fingerprints(300)]
    offsets = [0, 2, 3, 64, 64, 200, len(fingerprints)]
    batches = find_close_pairs(
        np.array(fingerprints).view(np.uint64), np.array(offsets), radius
    )
    assert sorted(pair for batch in batches for pair in zip(*batch)) == [
        (a, b)
        for start, end in zip(offsets, offsets[1:])
        for a, b in combinations(range(start, end), 2)
        if hamming_distance(fingerprints[a], fingerprints[b]) <= radius
    ]


@pytest.mark.parametrize(("mean_bucket", "slice_size"), [(512, 10), (-1, 8192)])
def test_bucket_slicing_and_longer_keys_preserve_connected_components(
    spark, monkeypatch, mean_bucket, slice_size
):
    monkeypatch.setattr(simhash, "MEAN_BUCKET", mean_bucket)
    monkeypatch.setattr(simhash, "SLICE_SIZE", slice_size)
    fingerprints = make_clustered_fingerprints(400)
    edges_df = simhash.build_fingerprint_edges(
        create_df(spark, "fingerprint long", zip(fingerprints)), 3
    )
    close_pairs = [
        (a, b) for a, b in combinations(fingerprints, 2) if hamming_distance(a, b) <= 3
    ]
    assert find_connected_components(
        fingerprints, collect_tuples(edges_df)
    ) == find_connected_components(fingerprints, close_pairs)


def test_partitions_by_tile_when_skewed_buckets_cannot_be_broadcast(spark):
    fingerprints_df = create_df(
        spark, "fingerprint long", zip(make_clustered_fingerprints(40))
    ).repartition(2)
    with settings(spark, {"spark.sql.autoBroadcastJoinThreshold": "-1"}):
        plan = get_physical_plan(simhash.build_fingerprint_edges(fingerprints_df, 3))
    assert re.search(r"hashpartitioning\(table#\d+, key#\d+L, tile#", plan)


def test_groups_match_brute_force_and_dedup_keeps_one_document_per_group(spark):
    words = prose(1, 600).split()
    rows = [
        (n, " ".join(words[: 600 - 2 * n])) for n in range(25)
    ] + EDGE_CASE_DOCUMENTS
    rows += [(30, "Two WORDS"), (31, "two\twords"), (32, "É"), (33, "é")]
    sorted_docs = sort_distinct_documents(rows)
    fingerprints = {doc: reference_simhash(doc[1]) for doc in sorted_docs}
    close_pairs = [
        (a, b)
        for a, b in combinations(sorted_docs, 2)
        if hamming_distance(fingerprints[a], fingerprints[b]) <= 3
    ]
    roots = find_connected_components(sorted_docs, close_pairs)
    assert any(
        hamming_distance(fingerprints[doc], fingerprints[roots[doc]]) > 3
        for doc in sorted_docs
    )

    docs_df = create_documents_df(spark, rows).repartition(3)
    all_docs = [(doc_id, text or "") for doc_id, text in rows]
    expected = [
        (doc[0], fingerprints[doc], roots[doc][0], roots[doc] == doc)
        for doc in all_docs
    ]
    assert_same_rows(simhash.find_near_duplicate_groups(docs_df), expected)
    assert_same_rows(
        simhash.drop_near_duplicates(docs_df).fillna({"text": ""}), set(roots.values())
    )
