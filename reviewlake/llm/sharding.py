"""Split a corpus, in document order, into contiguous shards of roughly equal byte size.

A global running sum would send every row through a single task. Instead, documents are split into
key ranges, one per shuffle partition. The range totals give each range its starting offset, so it
only has to sum its own rows. No Python runs on the executors.
"""

import json
from itertools import accumulate

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from reviewlake.llm.cluster import settle
from reviewlake.llm.documents import document_key, temp_column_name, text_or_empty


def assign_shards(docs: DataFrame, n_shards: int) -> DataFrame:
    """Add `size`, `byte_offset`, `shard` and `slot`, the row's zero-based index within its shard.

    A document's size is its UTF-8 byte length plus one for a separator, so null or empty text has
    size 1. Its offset is the total size of all preceding rows. It is assigned to the shard that
    contains its midpoint, so no shard deviates from the mean size by more than the largest
    document. Shards may be empty. Duplicate rows each get their own slot.
    """
    if n_shards < 1:
        raise ValueError("There must be at least one shard")
    key = temp_column_name()
    first_row_col = temp_column_name()
    sized_docs = docs.withColumns(
        {key: document_key(), "size": F.octet_length(text_or_empty()).cast("long") + 1}
    )
    sizes = settle(sized_docs.select(key, "size"))
    ranges = _RangeBoundaries(sizes, key)
    # Safe to broadcast: one row per shard, regardless of corpus size.
    shard_starts = (
        ranges.place(sizes, n_shards)
        .groupBy("shard")
        .agg(F.min("slot").alias(first_row_col))
    )
    sharded_docs = ranges.place(sized_docs, n_shards).join(
        F.broadcast(shard_starts), "shard"
    )
    return sharded_docs.withColumn("slot", F.col("slot") - F.col(first_row_col)).drop(
        key, first_row_col
    )


def write_shards(docs: DataFrame, n_shards: int, path: str) -> None:
    """Write the documents to a new Parquet dataset partitioned by shard.

    Each task writes its own ranges in slot order, so a shard spans multiple files and no task has
    to hold an entire shard.
    """
    sharded_docs = assign_shards(docs, n_shards).sortWithinPartitions("shard", "slot")
    sharded_docs.write.partitionBy("shard").parquet(path)


class _RangeBoundaries:
    """The upper bound of each key range, with its starting byte and row offsets.

    These are computed once and embedded in the plan as literals, so task retries see the same ranges.
    """

    def __init__(self, sizes: DataFrame, key: str):
        n_partitions = int(sizes.sparkSession.conf.get("spark.sql.shuffle.partitions"))
        by_range = sizes.repartitionByRange(n_partitions, key).groupBy(
            F.spark_partition_id()
        )
        range_stats = by_range.agg(F.max(key), F.sum("size"), F.count("*"))
        totals = sorted(range_stats.toDF("number", "last", "bytes", "rows").collect())
        bytes_before = [0, *accumulate(total.bytes for total in totals)]
        rows_before = [0, *accumulate(total.rows for total in totals)]
        key_type = sizes.schema[key].dataType.simpleString()
        self._key = key
        self._steps = [1 << bit for bit in range(len(totals).bit_length(), -1, -1)]
        self._last_keys = _array_literal(
            [total.last.asDict() for total in totals], key_type
        )
        self._bytes_before = _array_literal(bytes_before, "long")
        self._rows_before = _array_literal(rows_before, "long")
        self._total_bytes = bytes_before[-1]

    def place(self, sized_docs: DataFrame, n_shards: int) -> DataFrame:
        """Add `byte_offset`, `shard` and `slot`, where `slot` is the corpus-wide row index."""
        index_col = temp_column_name()
        index = F.col(index_col)
        window = Window.partitionBy(index).orderBy(self._key)
        running_size = F.sum("size").over(
            window.rowsBetween(Window.unboundedPreceding, 0)
        )
        with_offsets = sized_docs.withColumn(
            index_col, self._range_index()
        ).withColumns(
            {
                "byte_offset": self._bytes_before[index] + running_size - F.col("size"),
                "slot": self._rows_before[index] + F.row_number().over(window) - 1,
            }
        )
        twice_midpoint = (2 * F.col("byte_offset") + F.col("size")).cast(
            "decimal(20, 0)"
        )
        shard = F.call_function(
            "div", twice_midpoint * n_shards, F.lit(2 * self._total_bytes)
        )
        return with_offsets.withColumn("shard", shard.cast("int")).drop(index_col)

    def _range_index(self) -> Column:
        """Count the ranges that end before the row's key, using binary search."""

        def advance(index: Column, step: Column) -> Column:
            is_before = F.get(self._last_keys, index + step - 1) < F.col(self._key)
            return F.when(is_before, index + step).otherwise(index)

        return F.aggregate(F.lit(self._steps), F.lit(0), advance)


def _array_literal(values: list, element_type: str) -> Column:
    return F.from_json(F.lit(json.dumps(values)), f"array<{element_type}>")
