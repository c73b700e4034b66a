"""Exact substring deduplication using suffix arrays.

A corpus-wide suffix array would not fit on one machine, so the sliding byte windows (k-mers) are
bucketed by minimizer (the `anchor` column) and each bucket gets its own suffix array. A super-k-mer
is a run of consecutive windows with the same minimizer.

1. Shuffle only the minimizers first. A window with a unique minimizer cannot be a duplicate.
   A super-k-mer repeated within a text is processed once, here and in all later steps.
2. Extract the remaining super-k-mers, shuffle them to their minimizer's bucket and deduplicate
   them. Equal windows are adjacent in the bucket's suffix array, and the first occurrence in
   corpus order is kept.
3. Skewed minimizers are split across several buckets. An extra aggregation reduces their
   per-bucket first occurrences to global ones.
4. All other windows of these super-k-mers are duplicates, and their bytes are removed.

Super-k-mers and windows overlap, so they can be many times the size of the corpus. The steps that
shuffle them run in enough passes to keep the shuffle files below a fixed fraction of that size.
"""

from collections.abc import Iterator
from contextlib import closing
from functools import partial

import numpy as np
import pyarrow as pa
from numpy.lib.stride_tricks import sliding_window_view
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from reviewlake.llm.arrays import (
    find_equal_runs,
    flatten_binary_column,
    lengths_to_offsets,
    concat_ranges,
    find_runs,
    split_by_weight,
)
from reviewlake.llm.cluster import (
    BATCH_BYTES,
    MultiPassRunner,
    Share,
    prepare_workers,
    settle,
)
from reviewlake.llm.documents import (
    document_key,
    let,
    index_range,
    text_bytes,
    with_struct_fields,
    join_document_results,
)
from reviewlake.llm.minimizers import split_local_repeats, find_super_kmers
from reviewlake.llm.suffix_array import build_suffix_arrays
from reviewlake.operators.joins import union_all
from reviewlake.storage.scratch import Scratch

MIN_BYTES = 100
SUPER_KMERS_PER_BUCKET = 32
SORT_BATCH_BYTES = 1 << 19
# Each pass shuffles half the corpus size or this many bytes, whichever is larger.
MIN_PASS_BYTES = 64 << 20
# Approximate size of a shuffled row, excluding its text.
ROW_BYTES = 40

Batches = Iterator[pa.RecordBatch]


def dedup_substrings(docs: DataFrame, min_bytes: int = MIN_BYTES) -> DataFrame:
    """Add `removed_spans`, the maximal [start, end) ranges of duplicate bytes, and `kept_bytes`.

    A byte of the UTF-8 text is removed if it is in a substring of `min_bytes` that also starts
    earlier, in the same or a previous document. Substrings may overlap, never cross documents, and
    are matched against the original input. `kept_bytes` is binary as a span may end mid-character.

    Null or empty text yields empty output. Duplicate rows are not matched against each other.
    `docs` is scanned several times, so persist it first if it is expensive to compute.
    """
    if min_bytes < 1:
        raise ValueError("A repeated string has at least one byte")
    prepare_workers(docs.sparkSession)
    texts = docs.select(document_key().alias("doc"), text_bytes().alias("bytes"))
    size = _sum_column(texts, F.length("bytes"))
    with closing(Scratch(docs.sparkSession, compression="zstd")) as scratch:
        runner = MultiPassRunner(scratch, max(size // 2, MIN_PASS_BYTES))
        candidates = _find_duplicate_candidates(texts, size, min_bytes, runner)
        first_occurrences = _resolve_first_occurrences(
            _find_earliest_runs(candidates, min_bytes, runner), min_bytes, runner
        )
        spans = _find_duplicate_spans(candidates, first_occurrences, min_bytes)
        return join_document_results(
            docs,
            spans,
            lambda result: _remove_spans(F.coalesce(result["spans"], F.array())),
        )


def _find_duplicate_candidates(
    texts: DataFrame, size: int, width: int, runner: MultiPassRunner
) -> DataFrame:
    """Return each document's `bytes` and its super-k-mers with a recurring minimizer (`stretches`).

    Each super-k-mer has a `buckets` count. Repeats within the same text have a null `anchor`.
    """
    schema = _schema_with_doc_key(
        texts, "start int, windows int, anchor long, salt int, weight int"
    )
    minimizers = texts.mapInArrow(partial(_emit_minimizer_rows, width=width), schema)
    total = F.sum("weight").over(Window.partitionBy("anchor", "salt"))
    recurring = minimizers.withColumn("total", total).filter("salt > 0 OR total > 1")
    with closing(Scratch(texts.sparkSession)) as scratch:
        recurring = settle(recurring.drop("salt", "weight"), scratch)
        hot_keys = recurring.filter(F.col("total") > SUPER_KMERS_PER_BUCKET).groupBy(
            "anchor"
        )
        num_buckets = F.ceil(F.max("total") / SUPER_KMERS_PER_BUCKET).alias("buckets")
        run_pass = partial(
            _with_super_kmers,
            texts,
            recurring,
            settle(hot_keys.agg(num_buckets), scratch),
        )
        return runner.settle(run_pass, size + 2 * ROW_BYTES * recurring.count())


def _with_super_kmers(
    texts: DataFrame, recurring: DataFrame, split: DataFrame, share: Share
) -> DataFrame:
    """Build the `_find_duplicate_candidates` rows for the documents in one pass."""
    recurring = recurring.filter(share("doc"))
    with_buckets = recurring.filter("anchor IS NOT NULL").join(split, "anchor", "left")
    # A document's rows are spread across partitions, so map-side aggregation would not help.
    by_document = union_all(
        [with_buckets, recurring.filter("anchor IS NULL")]
    ).repartition("doc")
    num_buckets = F.coalesce("buckets", F.lit(1)).alias("buckets")
    super_kmers = F.sort_array(
        F.collect_list(F.struct("start", "windows", "anchor", num_buckets))
    )
    doc_super_kmers = by_document.groupBy("doc").agg(super_kmers.alias("stretches"))
    return (
        texts.filter(share("doc")).dropDuplicates(["doc"]).join(doc_super_kmers, "doc")
    )


def _emit_minimizer_rows(batches: Batches, width: int) -> Batches:
    """Emit one row per super-k-mer.

    When super-k-mers in a batch share a minimizer, the first holds their count as its `weight`.
    The rest are known to recur and get a `salt`, so that a hot minimizer does not cause skew.
    """
    for batch in batches:
        data, offsets = flatten_binary_column(batch["bytes"])
        window_count = len(data) - width + 1
        for chunk_start in range(0, window_count, BATCH_BYTES):
            super_kmers = find_super_kmers(
                data,
                offsets,
                width,
                chunk_start,
                min(chunk_start + BATCH_BYTES, window_count),
            )
            if not len(super_kmers.row):
                continue
            super_kmers, local_repeats = split_local_repeats(
                super_kmers, data, offsets, width
            )
            _, first_indices, counts = np.unique(
                super_kmers.anchor, return_index=True, return_counts=True
            )
            rows, starts, windows, minimizers = map(
                np.concatenate, zip(super_kmers, local_repeats)
            )
            indices = np.arange(len(rows), dtype=np.int32)
            weights = np.zeros(len(rows), np.int32)
            weights[first_indices] = counts
            yield pa.record_batch(
                {
                    "doc": batch["doc"].take(rows),
                    "start": starts.astype(np.int32),
                    "windows": windows.astype(np.int32),
                    "anchor": pa.array(
                        minimizers, mask=indices >= len(super_kmers.row)
                    ),
                    "salt": np.where(weights, 0, indices + 1),
                    "weight": weights,
                }
            )


def _find_earliest_runs(
    candidates: DataFrame, width: int, runner: MultiPassRunner
) -> DataFrame:
    """Run `_emit_first_occurrence_rows` over all buckets."""
    schema = _schema_with_doc_key(
        candidates, "start int, windows int, contested binary"
    )

    def run_pass(share: Share) -> DataFrame:
        excerpts = _extract_excerpts(candidates, width, share)
        return excerpts.mapInArrow(
            partial(_emit_first_occurrence_rows, width=width), schema
        )

    lengths = candidates.select(F.explode("stretches.windows").alias("windows"))
    return runner.settle(
        run_pass, _sum_column(lengths, F.col("windows") + width + ROW_BYTES)
    )


def _extract_excerpts(candidates: DataFrame, width: int, share: Share) -> DataFrame:
    """Extract super-k-mer `bytes` for one pass's minimizers, by `bucket` and in corpus order."""

    def is_in_pass(super_kmer: Column) -> Column:
        return super_kmer["anchor"].isNotNull() & share(super_kmer["anchor"])

    def build_excerpts(text: Column) -> Column:
        def build_excerpt(super_kmer: Column) -> Column:
            content = F.substring(
                text, super_kmer["start"] + 1, super_kmer["windows"] + width - 1
            )
            is_split = super_kmer["buckets"] > 1
            salt = F.when(is_split, F.pmod(F.xxhash64(content), super_kmer["buckets"]))
            return F.struct(
                super_kmer["start"].alias("start"),
                F.xxhash64(super_kmer["anchor"], salt).alias("bucket"),
                is_split.alias("is_split"),
                content.alias("bytes"),
            )

        return F.transform(F.filter("stretches", is_in_pass), build_excerpt)

    sorted_candidates = candidates.sortWithinPartitions("doc")
    excerpts = sorted_candidates.select(
        "doc", F.inline(let(F.col("bytes"), build_excerpts))
    )
    deduplicated = excerpts.mapInArrow(
        partial(map, _deduplicate_excerpts), excerpts.schema
    )
    return deduplicated.repartition("bucket").sortWithinPartitions(
        "bucket", "doc", "start"
    )


def _deduplicate_excerpts(excerpts: pa.RecordBatch) -> pa.RecordBatch:
    """Keep the first copy of each excerpt; later copies cannot contain a first occurrence."""
    codes = excerpts["bytes"].dictionary_encode().indices.to_numpy()
    return excerpts.take(np.sort(np.unique(codes, return_index=True)[1]))


def _resolve_first_occurrences(
    earliest_runs: DataFrame, width: int, runner: MultiPassRunner
) -> DataFrame:
    """Collect each document's global first occurrences into `kept` as (`start`, `windows`) runs."""
    unresolved = earliest_runs.filter(F.col("contested").isNotNull())
    windows = unresolved.withColumn("offset", F.explode(index_range(F.col("windows"))))
    content = F.substring("contested", F.col("offset") + 1, F.lit(width))
    position = F.struct("doc", (F.col("start") + F.col("offset")).alias("start"))

    def collect_by_document(df: DataFrame) -> DataFrame:
        runs = F.collect_list(F.struct("start", "windows")).alias("kept")
        return df.repartition("doc").groupBy("doc").agg(runs)

    def run_pass(share: Share) -> DataFrame:
        earliest = (
            windows.filter(share(content))
            .groupBy(content)
            .agg(F.min(position).alias("place"))
        )
        return collect_by_document(
            earliest.select("place.*", F.lit(1).alias("windows"))
        )

    resolved = runner.settle(
        run_pass, _sum_column(unresolved, F.col("windows")) * (width + ROW_BYTES)
    )
    all_runs = union_all(
        [
            collect_by_document(earliest_runs.filter(F.col("contested").isNull())),
            resolved,
        ]
    )
    return all_runs.groupBy("doc").agg(F.flatten(F.collect_list("kept")).alias("kept"))


def _emit_first_occurrence_rows(batches: Batches, width: int) -> Batches:
    """Emit the runs of windows that are first occurrences within their bucket.

    Runs whose minimizer is split across buckets include their bytes in `contested`.
    """
    for excerpts in map(_deduplicate_excerpts, _rebatch_by_bucket(batches)):
        data, offsets = flatten_binary_column(excerpts["bytes"])
        earliest = _find_earliest_windows(
            data, offsets, excerpts["bucket"].to_numpy(), width
        )
        rows = offsets.searchsorted(earliest, "right") - 1
        run_starts, windows = find_runs((np.diff(earliest) > 1) | (np.diff(rows) > 0))
        starts = earliest[run_starts]
        rows = rows[run_starts]
        unresolved_bytes = [None] * len(rows)
        for run in (
            excerpts["is_split"].to_numpy(zero_copy_only=False)[rows].nonzero()[0]
        ):
            unresolved_bytes[run] = data[
                starts[run] : starts[run] + windows[run] + width - 1
            ].tobytes()
        doc_positions = excerpts["start"].to_numpy()[rows] + starts - offsets[rows]
        yield pa.record_batch(
            {
                "doc": excerpts["doc"].take(rows),
                "start": doc_positions.astype(np.int32),
                "windows": windows.astype(np.int32),
                "contested": pa.array(unresolved_bytes, pa.binary()),
            }
        )


def _rebatch_by_bucket(batches: Batches) -> Batches:
    """Rebatch the rows so that no bucket spans two batches."""
    pending = []
    for batch in batches:
        rows = pa.concat_batches([*pending, batch])
        last_bucket_start = find_equal_runs(rows["bucket"].to_numpy())[0][-1]
        if last_bucket_start:
            yield rows[:last_bucket_start]
        pending = [_deduplicate_excerpts(rows[last_bucket_start:])]
    yield from pending


def _find_earliest_windows(
    data: np.ndarray, offsets: np.ndarray, buckets: np.ndarray, width: int
) -> np.ndarray:
    """Return the sorted positions of each distinct window's first occurrence in its bucket."""
    is_window = np.zeros(len(data), bool)
    is_window[concat_ranges(offsets[:-1], np.diff(offsets) - width + 1)] = True
    first_rows, counts = find_equal_runs(buckets)
    # Skip buckets with a single super-k-mer, which have no duplicate windows.
    first_rows = first_rows[counts > 1]
    counts = counts[counts > 1]
    starts = offsets[first_rows]
    sizes = offsets[first_rows + counts] - offsets[first_rows]
    for chunk in split_by_weight(sizes, SORT_BATCH_BYTES):
        positions = concat_ranges(starts[chunk], sizes[chunk])
        suffix_array = positions[
            build_suffix_arrays(data[positions], lengths_to_offsets(sizes[chunk]))
        ]
        suffix_array = suffix_array[is_window[suffix_array]]
        windows = sliding_window_view(data, width)[suffix_array]
        run_starts, _ = find_runs((windows[1:] != windows[:-1]).any(axis=1))
        is_window[suffix_array] = False
        is_window[np.minimum.reduceat(suffix_array, run_starts)] = True
    return is_window.nonzero()[0]


def _find_duplicate_spans(
    candidates: DataFrame, first_occurrences: DataFrame, width: int
) -> DataFrame:
    """Return each document's merged byte `spans` of candidate windows, minus first occurrences."""

    @F.arrow_udf("array<struct<start long, end long>>")
    def compute_spans(
        candidate_runs: pa.Array, first_occurrence_runs: pa.Array
    ) -> pa.Array:
        return _subtract_runs(candidate_runs, first_occurrence_runs, width)

    spans = compute_spans("stretches", F.coalesce("kept", F.array()))
    runs = F.arrays_zip("stretches.start", "stretches.windows").alias("stretches")
    joined = candidates.select("doc", runs).join(first_occurrences, "doc", "left")
    with_spans = with_struct_fields(joined, F.struct(spans.alias("spans")))
    return with_spans.select("doc", "spans").filter("size(spans) > 0")


def _subtract_runs(
    candidate_runs: pa.Array, first_occurrence_runs: pa.Array, width: int
) -> pa.Array:
    """Subtract each row's first occurrences from its candidates; merge the rest into byte spans."""
    row_shift = 33

    def to_intervals(runs: pa.Array) -> tuple[np.ndarray, np.ndarray]:
        flat = runs.flatten()
        rows = runs.value_parent_indices().to_numpy()
        starts = (rows << row_shift) + flat.field("start").to_numpy()
        return starts, starts + flat.field("windows").to_numpy()

    # Duplicate input rows contribute the same super-k-mers more than once.
    candidate_starts, candidate_ends = _merged(*to_intervals(candidate_runs))
    retained_starts, retained_ends = to_intervals(first_occurrence_runs)
    starts = np.sort(np.concatenate((candidate_starts, retained_ends)))
    ends = np.sort(np.concatenate((candidate_ends, retained_starts)))
    starts, ends = _merged(starts[starts < ends], ends[starts < ends] + width - 1)
    offsets = starts.searchsorted(np.arange(len(candidate_runs) + 1) << row_shift)
    position_mask = (1 << row_shift) - 1
    spans = pa.StructArray.from_arrays(
        [starts & position_mask, ends & position_mask], ["start", "end"]
    )
    return pa.ListArray.from_arrays(offsets, spans)


def _merged(starts: np.ndarray, ends: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Merge overlapping or adjacent intervals and return them in ascending order."""
    starts, ends = np.sort(starts), np.sort(ends)
    overlaps = (starts[1:] <= ends[:-1]).nonzero()[0]
    return np.delete(starts, overlaps + 1), np.delete(ends, overlaps)


def _remove_spans(spans: Column) -> Column:
    def concat_gaps(content: Column) -> Column:
        def extract_gap_before(index: Column) -> Column:
            start = F.zeroifnull(F.get(spans, index - 1)["end"])
            end = F.coalesce(F.get(spans, index)["start"], F.length(content))
            return F.substring(content, start + 1, end - start).cast("string")

        gaps = F.transform(index_range(F.size(spans) + 1), extract_gap_before)
        return F.concat_ws("", gaps).cast("binary")

    return F.struct(
        spans.alias("removed_spans"), let(text_bytes(), concat_gaps).alias("kept_bytes")
    )


def _sum_column(df: DataFrame, column: Column) -> int:
    return df.agg(F.sum(column)).first()[0] or 0


def _schema_with_doc_key(df: DataFrame, columns: str) -> str:
    """Build a DDL schema with the `doc` key of `df` followed by `columns`."""
    return f"doc {df.schema['doc'].dataType.simpleString()}, {columns}"
