"""Skew-tolerant window operators that process each key's rows in order.

A window sends all rows of a key to one task, which is fine for regular keys. A hot key that would
fill more than half a shuffle partition is range-partitioned into ordered slices. Each slice gets
its own window, and per-slice summaries propagate row counts and boundary values between slices.
"""

from collections.abc import Callable, Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from reviewlake.operators.joins import null_safe_join, union_all
from reviewlake.operators.ranking import get_latest_per_key
from reviewlake.storage.scratch import materialize

# Keys with at most this many rows are too small to be worth range partitioning.
SKEW_THRESHOLD_ROWS = 10_000

# Takes a DataFrame with a `_value` column, partition keys and sort columns. Adds `_position`
# (1-based), `_group_rows`, `_previous` (last preceding non-null value) and `_next` (lead value).
WindowStrategy = Callable[[DataFrame, Sequence[str], Sequence[str]], DataFrame]


def as_of_join(
    rows: DataFrame,
    events: DataFrame,
    keys: Sequence[str],
    row_time: str,
    event_time: str,
    tiebreakers: Sequence[str],
    skew_threshold: int = SKEW_THRESHOLD_ROWS,
) -> DataFrame:
    """Join each row to the latest event with the same key at or before the row's timestamp.

    Ties are resolved by taking the last event in `tiebreakers` order. Unmatched rows get nulls;
    null keys and timestamps never match. Rows and events are unioned into one sorted timeline, so
    the cost scales with the sum of their sizes rather than the product.
    """
    row_columns = [name for name in rows.columns if name not in keys]
    event_columns = [name for name in events.columns if name not in keys]
    dedup_keys = [*keys, event_time]
    events = materialize(
        get_latest_per_key(events.dropna(subset=dedup_keys), dedup_keys, tiebreakers)
    )
    timeline = union_all(
        [
            events.select(
                *keys,
                F.col(event_time).alias("_time"),
                F.lit(False).alias("_is_row"),
                F.struct(*event_columns).alias("_value"),
            ),
            rows.select(
                *keys,
                F.col(row_time).alias("_time"),
                F.lit(True).alias("_is_row"),
                F.hash(*row_columns).alias("_spread"),
                F.struct(*row_columns).alias("_row"),
            ),
        ]
    )

    def match_latest_event(
        df: DataFrame, add_window_columns: WindowStrategy
    ) -> DataFrame:
        # `_spread` lets range partitioning split rows that have the same key and timestamp.
        windowed = add_window_columns(df, keys, ["_time", "_is_row", "_spread"])
        return windowed.filter("_is_row").select(*keys, "_row.*", "_previous.*")

    return _apply_with_skew_handling(timeline, keys, skew_threshold, match_latest_event)


def build_scd2_versions(
    rows: DataFrame,
    keys: Sequence[str],
    order: Sequence[str],
    tracked_columns: Sequence[str],
    row_time: str,
    skew_threshold: int = SKEW_THRESHOLD_ROWS,
) -> DataFrame:
    """Collapse a key's consecutive rows with equal `tracked_columns` into SCD Type 2 versions.

    Returns the keys, `version` (1-based), the tracked columns, `row_count`, `valid_from` (the
    timestamp of the version's first row) and `valid_to` (the next version's `valid_from`, or null).
    Comparisons are null-safe.
    """

    def build_versions(df: DataFrame, add_window_columns: WindowStrategy) -> DataFrame:
        changes = add_window_columns(df, keys, order).filter("NOT _value <=> _previous")
        changes = changes.select(
            *keys,
            F.col("_value").alias("_state"),
            F.col("_position").alias("_start"),
            (F.col("_group_rows") + 1).alias("_end"),
            F.struct(
                F.col("_position").alias("start"), F.col(row_time).alias("time")
            ).alias("_value"),
        )
        return add_window_columns(changes, keys, ["_start"]).select(
            *keys,
            F.col("_position").cast("int").alias("version"),
            "_state.*",
            (F.coalesce("_next.start", "_end") - F.col("_start")).alias("row_count"),
            F.col("_value.time").alias("valid_from"),
            F.col("_next.time").alias("valid_to"),
        )

    states = rows.withColumn("_value", F.struct(*tracked_columns))
    columns = dict.fromkeys([*keys, *order, row_time, "_value"])
    return _apply_with_skew_handling(
        states.select(*columns), keys, skew_threshold, build_versions
    )


def _apply_with_skew_handling(
    rows: DataFrame,
    keys: Sequence[str],
    skew_threshold: int,
    transform: Callable[[DataFrame, WindowStrategy], DataFrame],
) -> DataFrame:
    """Run `transform` with plain windows on regular keys and range-partitioned ones on hot keys."""
    counts = rows.groupBy(F.struct(*keys).alias("key")).count()
    # The small keys are summed under a null key, since only their total matters.
    key_or_null = F.when(F.col("count") > skew_threshold, F.col("key")).alias("key")
    counts = materialize(counts.groupBy(key_or_null).agg(F.sum("count").alias("count")))
    total_rows = counts.agg(F.sum("count")).scalar()
    is_hot = F.isnotnull("key") & (
        F.col("count") > total_rows / (2 * _get_shuffle_partitions(rows))
    )
    hot_keys = counts.filter(is_hot).select("key.*")
    if hot_keys.isEmpty():
        return transform(rows, _add_window_columns)
    # Safe to broadcast: each hot key fills half a partition, so at most two exist per partition.
    hot_keys = F.broadcast(hot_keys)
    regular_df = transform(
        null_safe_join(rows, hot_keys, keys, "left_anti"), _add_window_columns
    )
    return regular_df.unionByName(
        transform(
            null_safe_join(rows, hot_keys, keys, "left_semi"),
            _add_window_columns_skewed,
        )
    )


def _get_shuffle_partitions(rows: DataFrame) -> int:
    return int(rows.sparkSession.conf.get("spark.sql.shuffle.partitions"))


def _add_window_columns(
    rows: DataFrame, keys: Sequence[str], order: Sequence[str]
) -> DataFrame:
    window = Window.partitionBy(*keys).orderBy(*order)
    preceding_frame = window.rowsBetween(Window.unboundedPreceding, -1)
    full_frame = window.rowsBetween(
        Window.unboundedPreceding, Window.unboundedFollowing
    )
    return rows.withColumns(
        {
            "_position": F.row_number().over(window).cast("long"),
            "_group_rows": F.count("*").over(full_frame),
            "_previous": F.last("_value", ignorenulls=True).over(preceding_frame),
            "_next": F.lead("_value").over(window),
        }
    )


def _add_window_columns_skewed(
    rows: DataFrame, keys: Sequence[str], order: Sequence[str]
) -> DataFrame:
    partitioned = rows.repartitionByRange(_get_shuffle_partitions(rows), *keys, *order)
    # Range boundaries come from sampling, so materialize the partition IDs before using them twice.
    sliced = materialize(partitioned.withColumn("_slice", F.spark_partition_id()))
    slice_keys = [*keys, "_slice"]
    sort_key = F.struct(*order)
    slice_stats = sliced.groupBy(*slice_keys).agg(
        F.count("*").alias("_rows"),
        F.min_by("_value", sort_key).alias("_first"),
        F.max_by("_value", F.when(F.col("_value").isNotNull(), sort_key)).alias(
            "_last"
        ),
    )
    slice_window = Window.partitionBy(*keys).orderBy("_slice")
    preceding_frame = slice_window.rowsBetween(Window.unboundedPreceding, -1)
    carryover = slice_stats.select(
        *slice_keys,
        F.struct(
            F.col("_rows").alias("rows"),
            F.sum("_rows").over(preceding_frame).alias("earlier_rows"),
            F.sum("_rows").over(Window.partitionBy(*keys)).alias("group_rows"),
            F.last("_last", ignorenulls=True).over(preceding_frame).alias("previous"),
            F.lead("_first").over(slice_window).alias("next"),
        ).alias("_carry"),
    )
    # Only a slice's first and last key can span slices, so at most two rows each are broadcast.
    split_keys = F.broadcast(carryover.filter("_carry.rows < _carry.group_rows"))
    windowed = null_safe_join(
        _add_window_columns(sliced, slice_keys, order), split_keys, slice_keys, "left"
    )
    is_last_in_slice = F.col("_position") == F.col("_group_rows")
    return windowed.withColumns(
        {
            "_position": F.col("_position") + F.zeroifnull("_carry.earlier_rows"),
            "_group_rows": F.coalesce("_carry.group_rows", "_group_rows"),
            "_previous": F.coalesce("_previous", "_carry.previous"),
            "_next": F.when(is_last_in_slice, F.col("_carry.next")).otherwise(
                F.col("_next")
            ),
        }
    ).drop("_slice", "_carry")
