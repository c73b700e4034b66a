"""Exact co-occurrence counts for item pairs that share two or more baskets.

A full self-join is quadratic in the size of the largest basket, and most of its pairs occur only
once. To avoid this, each item is excluded from its *anchor*, the largest basket that contains it.

* No qualifying pair is lost: of two baskets containing it, the smaller is neither item's anchor.
* The largest basket yields no pairs, and other baskets only pair items also found in larger ones.
* A pair's count misses at most one basket, the smaller of its two anchors. One lookup adds it back.

The remaining items of a basket are paired in tiles of bounded size, distributed across the cluster.
"""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from reviewlake.operators.joins import null_safe_join
from reviewlake.storage.scratch import materialize

TILE_ITEMS = 512


def count_cooccurrences(df: DataFrame, block_size: int = TILE_ITEMS) -> DataFrame:
    """Count item pairs in rows of non-null `basket`, `item` and boolean `marked`.

    Duplicate rows are allowed. Returns `item_a` < `item_b` with the number of baskets that contain
    both (`together`, at least 2), in which both are marked (`both_marked`) and that contain each
    item (`baskets_a`, `baskets_b`).
    """
    members = materialize(
        df.groupBy("basket", "item").agg(F.max("marked").alias("marked"))
    )
    basket_sizes = members.groupBy("basket").agg(F.count("*").alias("size"))
    with_sizes = null_safe_join(members, basket_sizes, ["basket"], "inner")
    item_stats = materialize(
        with_sizes.groupBy("item").agg(
            F.count("*").alias("baskets"),
            F.max(F.struct("size", "basket", "marked")).alias("anchor"),
        )
    ).filter("baskets > 1")
    non_anchor = null_safe_join(
        with_sizes.filter("size > 1"), item_stats, ["item"], "inner"
    ).filter("basket != anchor.basket")
    pairs = _count_pairs(non_anchor, block_size)
    for side in "ab":
        side_stats = item_stats.toDF(*(f"{name}_{side}" for name in item_stats.columns))
        pairs = null_safe_join(pairs, side_stats, [f"item_{side}"], "inner")
    return _add_anchor_basket(pairs, members).filter("together > 1")


def _count_pairs(members: DataFrame, block_size: int) -> DataFrame:
    """Count pairs with a tiled self-join. Items hash into blocks; a tile is a pair of blocks."""
    num_blocks = F.ceil(F.col("size") / block_size)
    block_id = F.pmod(F.xxhash64("item"), num_blocks)
    left = members.select(
        "basket",
        block_id.alias("row"),
        F.explode(F.sequence(block_id, num_blocks - 1)).alias("column"),
        F.struct("item", "marked").alias("one"),
    )
    right = members.select(
        "basket",
        F.explode(F.sequence(F.lit(0), block_id)).alias("row"),
        block_id.alias("column"),
        F.struct("item", "marked").alias("other"),
    )
    # Without the hint a small input is broadcast and all its tiles are expanded by one task.
    tiles = left.join(right.hint("shuffle_merge"), ["basket", "row", "column"])
    return (
        tiles.filter(
            (F.col("row") < F.col("column")) | (F.col("one.item") < F.col("other.item"))
        )
        .groupBy(
            F.least("one.item", "other.item").alias("item_a"),
            F.greatest("one.item", "other.item").alias("item_b"),
        )
        .agg(
            F.count("*").alias("together"),
            F.count_if(F.col("one.marked") & F.col("other.marked")).alias(
                "both_marked"
            ),
        )
    )


def _add_anchor_basket(pairs: DataFrame, members: DataFrame) -> DataFrame:
    """Add each pair's smaller anchor basket to its counts if it also contains the other item."""
    anchor = F.least("anchor_a", "anchor_b")
    other_item = F.when(anchor == F.col("anchor_a"), F.col("item_b")).otherwise(
        F.col("item_a")
    )
    keyed_pairs = pairs.withColumns({"basket": anchor["basket"], "item": other_item})
    is_match = F.col("marked").isNotNull()
    both_marked = is_match & F.col("marked") & anchor["marked"]
    return null_safe_join(keyed_pairs, members, ["basket", "item"], "left").select(
        "item_a",
        "item_b",
        (F.col("together") + is_match.cast("long")).alias("together"),
        (F.col("both_marked") + both_marked.cast("long")).alias("both_marked"),
        "baskets_a",
        "baskets_b",
    )
