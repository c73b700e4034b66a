"""Incrementally maintained product summary across all merchants.

Nearly every batch touches the most popular products, so recomputing the affected products would
shuffle most of the history each time. Instead, each batch's inserts and deletes are applied to the
stored totals as deltas. Scans of the stored tables are filtered by the batch's keys, so the tables
are not shuffled even if the batch is too large to broadcast.

* The distinct review count can be updated like a sum, provided that stored reviews sharing a
  service id with a changed review are counted in both the before and after states.
* A maximum cannot be updated by subtraction. A product is recomputed from its rows only if its
  latest review date or maximum title is removed with no equal or greater value to replace it.

If another job has modified the review tables since the last refresh, the summary is fully rebuilt.
"""

from collections.abc import Sequence
from functools import reduce
from operator import or_

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from reviewlake import names
from reviewlake.functions.ratings import sentiment_count_aggs, to_hundredths
from reviewlake.functions.sentiment import overall_sentiment
from reviewlake.operators.joins import semi_join, null_safe_join, union_all
from reviewlake.parallel import run_in_parallel
from reviewlake.plans import bronze
from reviewlake.plans.gold import PRODUCT_KEY
from reviewlake.plans.options import LoadOptions
from reviewlake.plans.silver import MERCHANT_ID_EXPR
from reviewlake.storage.warehouse import Snapshot, Transaction

SUM_COLUMNS = (
    "product_rows",
    "review_count",
    "stars",
    "ratings",
    "positive_reviews",
    "negative_reviews",
)
MAX_AGG_COLUMNS = ("product_title", "latest_review_date")
BEFORE, AFTER = -1, 1
REVIEW_COLUMNS = ("_row_id", "merchant__identifier", "service__id")
PRODUCT_COLUMNS = (
    "_parent_id",
    "product__sku",
    "product__title",
    "rating__rating",
    "created_at",
)


def rebuild(tx: Transaction) -> None:
    """Rebuild the summary from all rows of the bronze tables."""
    # Force a sort-merge join: Spark would estimate size from three compressed columns and
    # broadcast all reviews.
    reviews = tx.read(names.REVIEWS).hint("merge")
    totals = _aggregate_totals(_join_reviews(tx.read(names.PRODUCTS), reviews))
    tx.replace(names.RUNNING_SUMMARY, _build_summary_rows(tx, totals))
    tx.marks[names.RUNNING_SUMMARY] = _get_bronze_version(tx)


def apply_deliveries(
    tx: Transaction, deliveries: DataFrame, options: LoadOptions = LoadOptions()
) -> None:
    """Merge deliveries into bronze and refresh the products with inserted or deleted rows.

    Products with no remaining rows are deleted from the summary. Refreshed rows get a
    `refreshed_in` greater than all previous values.
    """
    is_current = tx.marks.get(names.RUNNING_SUMMARY) == _get_bronze_version(tx)
    pre_merge = Snapshot(tx.spark, tx.version, tx.tables, tx.marks)
    changes = bronze.merge_reviews(
        tx, bronze.prepare_delivered_reviews(deliveries), options
    )
    if not is_current:
        rebuild(tx)
        return
    deltas = tx.stage(_compute_deltas(_build_before_after_rows(tx, pre_merge, changes)))
    affected = tx.stage(_apply_deltas(tx.read(names.RUNNING_SUMMARY), deltas))

    def build_refreshed_rows() -> DataFrame:
        remaining = affected.filter("product_rows > 0")
        to_recompute = remaining.filter("lost_maximum")
        recomputed = (
            [] if to_recompute.isEmpty() else [_recompute_totals(tx, to_recompute)]
        )
        return _build_summary_rows(
            tx, union_all([remaining.filter("NOT lost_maximum"), *recomputed])
        )

    refreshed, _ = run_in_parallel(
        tx.spark,
        lambda: tx.write(names.RUNNING_SUMMARY, build_refreshed_rows()),
        lambda: tx.remove(names.RUNNING_SUMMARY, affected.select(*PRODUCT_KEY)),
    )
    tx.append(names.RUNNING_SUMMARY, refreshed)
    tx.marks[names.RUNNING_SUMMARY] = _get_bronze_version(tx)


def diff_summaries(old: DataFrame, new: DataFrame) -> DataFrame:
    """Return the products that are 'new', 'withdrawn' or 'changed' between two summary tables."""
    measures = ("review_count", "avg_product_review_rating", "overall_sentiment")
    summaries = {"old": old, "new": new}
    by_product = union_all(
        summary.select(*PRODUCT_KEY, F.struct(*measures).alias(side))
        for side, summary in summaries.items()
    ).groupBy(*PRODUCT_KEY)
    change = (
        F.when(F.isnull("old"), "new")
        .when(F.isnull("new"), "withdrawn")
        .otherwise("changed")
    )
    return (
        by_product.agg(F.max("old").alias("old"), F.max("new").alias("new"))
        .filter("NOT old <=> new")
        .select(
            *PRODUCT_KEY,
            change.alias("change"),
            *(
                F.col(side)[name].alias(f"{side}_{name}")
                for name in measures
                for side in summaries
            ),
        )
    )


def _get_bronze_version(tx: Transaction) -> int:
    """Return a counter that increases with every change to the review or product rows."""
    return sum(tx.change_count(table) for table in (names.REVIEWS, names.PRODUCTS))


def _aggregate_totals(
    products: DataFrame, extra_keys: Sequence[str] = (), *extra_aggs: Column
) -> DataFrame:
    """Aggregate `SUM_COLUMNS` and `MAX_AGG_COLUMNS` per product.

    `products` must already be joined to the parent reviews.
    """
    rating = F.col("rating__rating")
    keys = F.expr(MERCHANT_ID_EXPR).alias("merchant_id"), F.col("product__sku").alias(
        "product_sku"
    )
    return products.groupBy(*keys, *extra_keys).agg(
        F.count("*").alias("product_rows"),
        F.count_distinct("service__id").alias("review_count"),
        # A decimal sum is exact and avoids overflow, so even extreme ratings can be subtracted.
        F.sum(F.zeroifnull(rating).cast("decimal(38,0)")).alias("stars"),
        F.count(rating).alias("ratings"),
        *sentiment_count_aggs(rating),
        F.max("product__title").alias("product_title"),
        F.max("created_at").alias("latest_review_date"),
        *extra_aggs,
    )


def _build_before_after_rows(
    tx: Transaction, pre_merge: Snapshot, changes: bronze.ReviewChanges
) -> DataFrame:
    """Return the product rows affected by a merge, tagged with `side` BEFORE or AFTER.

    `moved` is true for deleted or inserted rows, and false for unchanged rows that share a service
    id with them.
    """
    removed = changes.removed_reviews.select(
        *REVIEW_COLUMNS, F.lit(True).alias("moved")
    )
    service_ids = (
        union_all([changes.added_reviews, removed]).select("service__id").dropna()
    )
    candidates = pre_merge.read_candidates(names.REVIEWS, service_ids).select(
        *REVIEW_COLUMNS
    )
    same_service = semi_join(candidates, service_ids, ["service__id"])
    unchanged = same_service.join(removed, "_row_id", "left_anti")
    reviews = tx.stage(
        union_all([removed, unchanged.withColumn("moved", F.lit(False))])
    )
    products = pre_merge.read_candidates(
        names.PRODUCTS, reviews.selectExpr("_row_id AS _parent_id")
    )
    sides = F.when(F.col("moved"), F.lit([BEFORE])).otherwise(F.lit([BEFORE, AFTER]))
    existing = bronze.join_parent_reviews(products, reviews).withColumn(
        "side", F.explode(sides)
    )
    added = changes.added_products.withColumns(
        {"side": F.lit(AFTER), "moved": F.lit(True)}
    )
    return union_all([existing, added])


def _compute_deltas(before_after_rows: DataFrame) -> DataFrame:
    """Compute the aggregate deltas for each product with inserted or deleted rows."""
    side = F.col("side")
    return (
        _aggregate_totals(
            before_after_rows, ["side"], F.bool_or("moved").alias("moved")
        )
        .groupBy(*PRODUCT_KEY)
        .agg(
            F.bool_or("moved").alias("moved"),
            *(F.sum(side * F.col(name)).alias(f"{name}_delta") for name in SUM_COLUMNS),
            *(
                F.max(F.when(side == BEFORE, F.col(name))).alias(f"{name}_out")
                for name in MAX_AGG_COLUMNS
            ),
            *(
                F.max(F.when(side == AFTER, F.col(name))).alias(f"{name}_in")
                for name in MAX_AGG_COLUMNS
            ),
        )
        .filter("moved")
    )


def _apply_deltas(summary: DataFrame, deltas: DataFrame) -> DataFrame:
    """Return updated totals for products with a delta; `lost_maximum` flags those to recompute."""
    # Filter the summary first; otherwise the entire right side of the left join would be shuffled.
    affected = null_safe_join(
        summary, deltas.select(*PRODUCT_KEY), PRODUCT_KEY, "left_semi"
    )
    lost_max_flags = (
        F.expr(f"{c}_out = {c} AND ({c}_in IS NULL OR {c}_in < {c})")
        for c in MAX_AGG_COLUMNS
    )
    return null_safe_join(deltas, affected, PRODUCT_KEY, "left").select(
        *PRODUCT_KEY,
        *(
            (F.zeroifnull(name) + F.col(f"{name}_delta")).alias(name)
            for name in SUM_COLUMNS
        ),
        *(F.greatest(name, f"{name}_in").alias(name) for name in MAX_AGG_COLUMNS),
        reduce(or_, lost_max_flags).eqNullSafe(True).alias("lost_maximum"),
    )


def _recompute_totals(tx: Transaction, products: DataFrame) -> DataFrame:
    """Recompute the totals of the given products from all their stored rows."""
    skus = products.selectExpr("product_sku AS product__sku")
    candidates = tx.read_candidates(names.PRODUCTS, skus).select(*PRODUCT_COLUMNS)
    product_rows = tx.stage(semi_join(candidates, skus, ["product__sku"]))
    reviews = tx.read_candidates(
        names.REVIEWS, product_rows.selectExpr("_parent_id AS _row_id")
    )
    return null_safe_join(
        _aggregate_totals(_join_reviews(product_rows, reviews)),
        products,
        PRODUCT_KEY,
        "left_semi",
    )


def _join_reviews(products: DataFrame, reviews: DataFrame) -> DataFrame:
    return bronze.join_parent_reviews(products, reviews.select(*REVIEW_COLUMNS))


def _build_summary_rows(tx: Transaction, totals: DataFrame) -> DataFrame:
    sentiment = overall_sentiment(F.col("positive_reviews"), F.col("negative_reviews"))
    avg_rating = F.try_divide(F.col("stars").cast("double"), "ratings")
    return totals.select(
        *PRODUCT_KEY,
        *SUM_COLUMNS,
        *MAX_AGG_COLUMNS,
        to_hundredths(avg_rating).alias("avg_product_review_rating"),
        sentiment.alias("overall_sentiment"),
        F.lit(tx.version + 1).alias("refreshed_in"),
    )
