"""Shards must be contiguous, balanced and independent of how the input is partitioned."""

from collections import Counter
from random import Random

import pytest

from reviewlake.llm.sharding import assign_shards, write_shards
from tests.llm.corpus import (
    EDGE_CASE_DOCUMENTS,
    create_documents_df,
    sort_distinct_documents,
)
from tests.support import assert_same_rows, get_physical_plan

COLUMNS = ("doc_id", "size", "byte_offset", "shard", "slot")


def compute_expected_shards(rows, num_shards: int) -> list[tuple]:
    doc_counts = Counter((doc_id, text or "") for doc_id, text in rows)
    sorted_docs = [
        doc for doc in sort_distinct_documents(rows) for _ in range(doc_counts[doc])
    ]
    sizes = [len(text.encode()) + 1 for _, text in sorted_docs]
    assignments, offset, next_slot = [], 0, Counter()
    for (doc_id, _), size in zip(sorted_docs, sizes):
        shard = (2 * offset + size) * num_shards // (2 * sum(sizes))
        assignments.append((doc_id, size, offset, shard, next_slot[shard]))
        offset, next_slot[shard] = offset + size, next_slot[shard] + 1
    return assignments


def test_shard_assignments_match_global_running_sum(spark):
    rng = Random(1)
    rows = [
        (3 * n, "é" * rng.randint(0, 900)) for n in range(300)
    ] + EDGE_CASE_DOCUMENTS
    sharded_df = assign_shards(create_documents_df(spark, rows).repartition(5), 8)
    assert_same_rows(sharded_df.select(*COLUMNS), compute_expected_shards(rows, 8))
    assert "SinglePartition" not in get_physical_plan(sharded_df)


def test_written_shards_are_balanced_within_one_document(spark, tmp_path):
    path = str(tmp_path / "shards")
    write_shards(
        create_documents_df(spark, [(n, "x" * (n % 50)) for n in range(500)]), 3, path
    )
    shard_sizes = spark.read.parquet(path).groupBy("shard").sum("size").collect()
    assert sorted(shard for shard, _ in shard_sizes) == [0, 1, 2]
    assert all(abs(size - 12_750 / 3) <= 50 for _, size in shard_sizes)


def test_rejects_zero_shards(spark):
    with pytest.raises(ValueError):
        assign_shards(create_documents_df(spark, []), 0)
