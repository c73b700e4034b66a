"""Joins and unions."""

from collections.abc import Callable, Iterable, Sequence
from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from reviewlake.storage.scratch import materialize

ROWS_PER_SALT = 1_000
BLOOM_FILTER_WORDS = 1 << 20


def null_safe_join(
    rows: DataFrame, other: DataFrame, keys: Sequence[str], how: str
) -> DataFrame:
    """Join on equally named keys, null matching null, so that a hot key of `rows` can be split.

    Adaptive execution splits a skewed partition only if both sides come straight from a shuffle
    and no later step relies on the join's partitioning. A plain equi-join with an aggregate of
    the same key reuses that aggregate's partitioning, and the hot key then stays in one task.
    Null-safe keys hash differently, which gives the join shuffles of its own.

    Except in an inner join only `rows` can be split, so `other` should not repeat a key often.
    Where null must match nothing, filter it out of `other`. The key columns are those of `rows`.
    """
    renamed = {key: f"_other_{key}" for key in keys}
    condition = [F.col(key).eqNullSafe(F.col(alias)) for key, alias in renamed.items()]
    return rows.join(other.withColumnsRenamed(renamed), condition, how).drop(
        *renamed.values()
    )


def salted_left_join(
    rows: DataFrame,
    other: DataFrame,
    keys: Sequence[str],
    share_rows: int = ROWS_PER_SALT,
) -> DataFrame:
    """A left `join_on` in which a key may be hot in `other` too, whose rows must be distinct.

    Such a key's rows are salted into shares of about `share_rows`, and each of its rows on the
    left meets every share. Shares are large, so none is empty and no row is left unmatched.
    """
    counts = other.groupBy(*keys).agg(
        F.floor(F.count("*") / share_rows).alias("_shares")
    )
    crowded = counts.filter("_shares > 1")
    if crowded.isEmpty():
        return null_safe_join(rows, other, keys, "left")
    crowded = materialize(crowded)
    shares = F.coalesce("_shares", F.lit(1))
    salts = F.explode(F.sequence(F.lit(0), shares - 1)), F.pmod(
        F.xxhash64(*other.columns), shares
    )
    left, right = (
        null_safe_join(side, crowded, keys, "left")
        .withColumn("_salt", salt)
        .drop("_shares")
        for side, salt in zip((rows, other), salts)
    )
    return null_safe_join(left, right, [*keys, "_salt"], "left").drop("_salt")


def semi_join(rows: DataFrame, other: DataFrame, keys: Sequence[str]) -> DataFrame:
    """The rows whose key occurs in `other`, however often it does."""
    return null_safe_join(rows, other.select(*keys).distinct(), keys, "left_semi")


def anti_join(rows: DataFrame, other: DataFrame, keys: Sequence[str]) -> DataFrame:
    """The rows whose key does not occur in `other`."""
    return null_safe_join(rows, other.select(*keys).distinct(), keys, "left_anti")


def bloom_prefilter(rows: DataFrame, keys: DataFrame) -> DataFrame:
    """All rows that equal a row of `keys` in its columns, and a few others, without a shuffle.

    An exact join that follows then shuffles only these. The keys are broadcast as a Bloom filter of
    at most `FILTER_WORDS` 64-bit words; beyond some ten million keys it lets ever more rows pass.
    """
    code = _hash_keys(rows, keys.columns)
    return rows.join(
        F.broadcast(_build_bloom_filter(keys, code)), _is_bit_set(code), "left_semi"
    )


def split_by_duplicate_keys(
    rows: DataFrame,
    keys: DataFrame,
    save: Callable[[DataFrame], DataFrame] = materialize,
) -> tuple[DataFrame, DataFrame]:
    """Rows that surely equal at most one row of `keys` in its columns, and all the other rows.

    The others are the `candidates` for the keys that repeat. Only hashes of the keys are shuffled,
    and `save` keeps the filter for all who read the two parts.
    """
    code = _hash_keys(rows, keys.columns)
    repeated = keys.groupBy(code.alias("_code")).count().filter("count > 1")
    words = F.broadcast(save(_build_bloom_filter(repeated, F.col("_code"))))
    is_marked = _is_bit_set(code)
    return rows.join(words, is_marked, "left_anti"), rows.join(
        words, is_marked, "left_semi"
    )


def union_all(parts: Iterable[DataFrame]) -> DataFrame:
    """All rows of all parts, matched by column name; a column that a part lacks is null."""
    return reduce(
        lambda rows, more: rows.unionByName(more, allowMissingColumns=True), parts
    )


def _hash_keys(rows: DataFrame, keys: Sequence[str]) -> Column:
    return F.xxhash64(*(F.col(name).cast(rows.schema[name].dataType) for name in keys))


def _bloom_bit_mask(code: Column) -> Column:
    places = (
        F.shiftrightunsigned(code, shift).cast("int") % 64 for shift in (46, 52, 58)
    )
    ones = (
        F.call_function("shiftleft", F.lit(1).cast("long"), place) for place in places
    )
    return reduce(lambda a, b: a.bitwiseOR(b), ones)


def _build_bloom_filter(keys: DataFrame, code: Column) -> DataFrame:
    by_word = keys.groupBy(F.pmod(code, BLOOM_FILTER_WORDS).alias("_word"))
    return by_word.agg(F.bit_or(_bloom_bit_mask(code)).alias("_bits"))


def _is_bit_set(code: Column) -> Column:
    word = F.pmod(code, BLOOM_FILTER_WORDS)
    bits = _bloom_bit_mask(code)
    return (word == F.col("_word")) & (bits.bitwiseAND(F.col("_bits")) == bits)
