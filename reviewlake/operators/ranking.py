"""Latest-per-key deduplication and top-N ranking, with rows pruned before any shuffle."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F


def get_latest_per_key(
    df: DataFrame, keys: Sequence[str], order: Sequence[str], *measures: Column
) -> DataFrame:
    """Return the latest row per key by `order`, plus any per-key aggregates in `measures`.

    Uses an aggregate rather than a window, so each task shuffles one row per key regardless of
    the number of duplicates.
    """
    payload = F.struct(*(name for name in df.columns if name not in keys))
    grouped = df.groupBy(*keys).agg(
        F.max_by(payload, F.struct(*order)).alias("_last"), *measures
    )
    return grouped.select(*keys, "_last.*", *grouped.columns[len(keys) + 1 :])


def top_n(df: DataFrame, order: Sequence[Column], n: int) -> DataFrame:
    """Return the top `n` rows by `order`, ranked from 1 in a leading `place` column."""
    top_df = df.orderBy(*order).limit(n)
    # The window is unpartitioned, but it only processes the `n` rows left after the limit.
    return top_df.select(
        F.row_number().over(Window.orderBy(*order)).alias("place"), "*"
    )


def top_n_per_group(
    df: DataFrame, group_by: Sequence[str], order: Sequence[Column], n: int
) -> DataFrame:
    """Return the top `n` rows of each group by `order`, ranked from 1 in `place`.

    Spark pushes the limit below the shuffle, so a task sends at most `n` rows per group.
    """
    rank = F.row_number().over(Window.partitionBy(*group_by).orderBy(*order))
    other_columns = [name for name in df.columns if name not in group_by]
    return df.select(*group_by, rank.alias("place"), *other_columns).filter(
        F.col("place") <= n
    )
