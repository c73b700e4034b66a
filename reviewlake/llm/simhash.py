"""Group near-duplicate documents by the Hamming distance between their SimHash fingerprints.

Fingerprints are deduplicated, then bucketed so that every close pair is guaranteed to share a
bucket (Manku, Jain and Das Sarma, 2007). Comparisons within a bucket are bit-sliced. Tasks emit a
spanning forest instead of all matching pairs, and its connected components are the groups.
"""

from collections.abc import Iterator
from functools import partial
from itertools import combinations, repeat

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from xxhash import xxh64_intdigest

from reviewlake.llm.arrays import flatten_list_column
from reviewlake.llm.bit_slices import BITS, find_close_pairs
from reviewlake.llm.cluster import broadcast_if_small, prepare_workers, settle
from reviewlake.llm.documents import document_key, temp_column_name, text_bytes
from reviewlake.operators.graph import connected_components

SHINGLE_WORDS = 3
MAX_DISTANCE = 3
HASH_SEED = 42
# Blocking keys target this mean bucket size. Buckets larger than SLICE_SIZE are split into slices.
MEAN_BUCKET = 512
SLICE_SIZE = 8192
_HASHES_PER_BATCH = 1 << 15


def find_near_duplicate_groups(
    docs: DataFrame,
    shingle_words: int = SHINGLE_WORDS,
    max_distance: int = MAX_DISTANCE,
) -> DataFrame:
    """Return `doc_id`, `fingerprint`, `component_id` and `is_representative` for each input row.

    Documents are linked if their fingerprints differ in at most `max_distance` bits.
    `component_id` is the id of the connected component's first document, which is its
    representative. Null texts and texts without words have fingerprint 0 and are linked as usual.
    """
    groups = _assign_groups(docs, shingle_words, max_distance)
    return groups.select(
        "doc.doc_id",
        "fingerprint",
        F.col("first.doc_id").alias("component_id"),
        (F.col("doc") == F.col("first")).alias("is_representative"),
    )


def drop_near_duplicates(
    docs: DataFrame,
    shingle_words: int = SHINGLE_WORDS,
    max_distance: int = MAX_DISTANCE,
) -> DataFrame:
    """Keep one row per `find_near_duplicate_groups` group, even if that row has exact duplicates."""
    join_key = temp_column_name()
    groups = _assign_groups(docs, shingle_words, max_distance)
    doc_counts = groups.groupBy(
        "doc", (F.col("doc") == F.col("first")).alias("stays")
    ).count()
    duplicates = settle(doc_counts.filter("NOT stays OR count > 1"))

    def join_docs(lookup: DataFrame, how: str) -> DataFrame:
        keys = broadcast_if_small(lookup.select(F.col("doc").alias(join_key)))
        return docs.withColumn(join_key, document_key()).join(keys, join_key, how)

    deduped = join_docs(duplicates, "left_anti")
    duplicated_representatives = duplicates.filter("stays")
    if not duplicated_representatives.isEmpty():
        deduped = deduped.union(
            join_docs(duplicated_representatives, "left_semi").dropDuplicates(
                [join_key]
            )
        )
    return deduped.drop(join_key)


def simhash(text: bytes, shingle_words: int = SHINGLE_WORDS) -> int:
    """Return a text's signed fingerprint, setting each bit by majority vote of its shingle hashes.

    Words are split on ASCII whitespace, with A-Z lowercased. A text shorter than `shingle_words`
    words is treated as a single shingle.
    """
    words = text.lower().split()
    shingles = map(
        b" ".join, zip(*(words[i:] for i in range(min(shingle_words, len(words)))))
    )
    hashes = np.fromiter(map(xxh64_intdigest, shingles, repeat(HASH_SEED)), "<u8")
    votes = np.zeros(BITS, np.int64)
    for start in range(0, len(hashes), _HASHES_PER_BATCH):
        bits = np.unpackbits(hashes[start : start + _HASHES_PER_BATCH].view(np.uint8))
        votes += bits.reshape(-1, BITS).sum(axis=0, dtype=np.uint16)
    return int.from_bytes(np.packbits(2 * votes > len(hashes)), "little", signed=True)


def build_fingerprint_edges(fingerprints: DataFrame, max_distance: int) -> DataFrame:
    """Return edges (`a`, `b`) that connect distinct fingerprints exactly as all close pairs would."""
    prepare_workers(fingerprints.sparkSession)
    masks = _blocking_key_masks(fingerprints.count(), max_distance)
    blocking_keys = F.array(
        *(F.col("fingerprint").bitwiseAND(F.lit(mask).cast("long")) for mask in masks)
    )
    bucketed = fingerprints.select(
        "fingerprint", F.posexplode(blocking_keys).alias("table", "key")
    )
    bucket_sizes = bucketed.groupBy("table", "key").count()
    skewed_buckets = settle(bucket_sizes.filter(F.col("count") > SLICE_SIZE))
    tiled = bucketed.join(skewed_buckets, ["table", "key"], "left").withColumn(
        "tile", _assign_tiles()
    )
    members = F.collect_list("fingerprint").alias("members")
    # Repartition by tile, since a shuffle join would leave all of a bucket's tiles in one task.
    tiles = (
        tiled.repartition("table", "key", "tile")
        .groupBy("table", "key", "tile")
        .agg(members)
    )
    candidate_tiles = tiles.select("members").filter(F.size("members") > 1)
    return candidate_tiles.mapInArrow(
        partial(_find_spanning_edges, radius=max_distance), "a long, b long"
    )


def _assign_groups(docs: DataFrame, shingle_words: int, max_distance: int) -> DataFrame:
    """Return each row's `doc` key and `fingerprint`, and the key of its group's `first` document."""
    if shingle_words < 1 or not 0 <= max_distance < BITS // 2:
        raise ValueError(
            f"A shingle needs a word, and the distance must be 0 to {BITS // 2 - 1}"
        )
    prepare_workers(docs.sparkSession)

    @F.arrow_udf("long")
    def fingerprint(texts: pa.Array) -> pa.Array:
        return pa.array(
            [simhash(text, shingle_words) for text in texts.to_pylist()], pa.int64()
        )

    columns = document_key().alias("doc"), fingerprint(text_bytes()).alias(
        "fingerprint"
    )
    doc_fingerprints = settle(docs.select(*columns))
    distinct_fingerprints = settle(
        doc_fingerprints.groupBy("fingerprint").agg(F.min("doc").alias("first"))
    )
    components = connected_components(
        build_fingerprint_edges(distinct_fingerprints, max_distance)
    )
    labels = components.withColumnRenamed("node", "fingerprint")
    labelled = settle(distinct_fingerprints.join(labels, "fingerprint", "left"))
    connected = labelled.filter(F.col("component").isNotNull())
    representatives = settle(
        connected.groupBy("component").agg(F.min("first").alias("first"))
    )
    resolved = connected.drop("first").join(representatives, "component")
    singletons = labelled.filter(F.col("component").isNull())
    return doc_fingerprints.join(
        resolved.unionByName(singletons).drop("component"), "fingerprint"
    )


def _blocking_key_masks(count: int, radius: int) -> list[int]:
    """Return signed bit masks such that two fingerprints within `radius` match under at least one.

    With the bits split into `radius + k` blocks, at least k blocks must match exactly. A larger k
    gives more masks and smaller buckets, which affects the cost but never the result.
    """
    viable_block_counts = (
        k for k in (1, 2) if count >> (BITS * k // (radius + k)) <= MEAN_BUCKET
    )
    n_exact_blocks = next(viable_block_counts, 3)
    n_blocks = radius + n_exact_blocks
    blocks = [
        sum(1 << bit for bit in range(offset, BITS, n_blocks))
        for offset in range(n_blocks)
    ]
    masks = [sum(subset) for subset in combinations(blocks, n_exact_blocks)]
    return np.array(masks, np.uint64).view(np.int64).tolist()


def _assign_tiles() -> Column:
    """Emit a tile id pairing the fingerprint's slice with each other slice, or 0 if unsliced."""
    n_slices = F.ceil(F.col("count") / SLICE_SIZE)
    slice_id = F.pmod(F.xxhash64("fingerprint"), n_slices)

    def get_tile_id(step: Column) -> Column:
        other_slice_id = (slice_id + step) % n_slices
        return F.least(slice_id, other_slice_id) * n_slices + F.greatest(
            slice_id, other_slice_id
        )

    tile_ids = F.transform(F.sequence(F.lit(1), n_slices - 1), get_tile_id)
    return F.explode(F.coalesce(tile_ids, F.array(F.lit(0))))


def _find_spanning_edges(
    batches: Iterator[pa.RecordBatch], radius: int
) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        members, offsets = flatten_list_column(batch["members"])
        roots = np.arange(len(members))
        for left, right in find_close_pairs(members.view(np.uint64), offsets, radius):
            roots = _union_find(roots, left, right)
        has_parent = roots != np.arange(len(members))
        yield pa.record_batch(
            {"a": members[has_parent], "b": members[roots[has_parent]]}
        )


def _union_find(roots: np.ndarray, left: np.ndarray, right: np.ndarray) -> np.ndarray:
    """Union the sets of each pair and return every node's root, the smallest node in its set."""
    while (is_disjoint := roots[left] != roots[right]).any():
        left = roots[left[is_disjoint]]
        right = roots[right[is_disjoint]]
        np.minimum.at(roots, np.maximum(left, right), np.minimum(left, right))
        while not np.array_equal(grandparents := roots[roots], roots):
            roots = grandparents
    return roots
