"""Low-cost approximate metrics for monitoring. Tasks shuffle fixed-size sketches, not rows."""

from datetime import date

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from reviewlake.functions.calendar import (
    MICROS_PER_HOUR,
    date_literal,
    micros_between,
    utc_month,
)
from reviewlake.functions.ratings import is_negative
from reviewlake.operators.joins import union_all

# 2^14 HyperLogLog registers: a standard error of 0.8 % in about 8 KB.
HLL_LG_CONFIG_K = 14

LAG_QUANTILES = {"p50_hours": 0.5, "p90_hours": 0.9, "p99_hours": 0.99}
# The relative rank error of a quantile is at most 1 / LAG_ACCURACY.
LAG_ACCURACY = 2_000

# With this many counters, a SKU's count error is below 0.05 % of all rows. So every SKU with a
# 0.2 % share reaches HEAVY_HITTER_MIN_SHARE, none below 0.1 % does, and at most 1,000 qualify.
HEAVY_HITTER_COUNTERS = 6_000
HEAVY_HITTER_MIN_SHARE = 0.0015
MAX_HEAVY_HITTERS = 1_000
SKETCH_MERGE_BUCKETS = 64


def build_monthly_reach_sketches(product_reviews: DataFrame) -> DataFrame:
    """Build review and SKU HLL sketches per merchant and UTC month, with exact `product_rows`."""
    sku = F.col("product_sku")
    return (
        product_reviews.filter("review_created_at IS NOT NULL")
        .groupBy(
            "merchant_id", utc_month(F.col("review_created_at")).alias("review_month")
        )
        .agg(
            F.count("*").alias("product_rows"),
            _distinct_sketch(F.col("service_id")).alias("reviews"),
            _distinct_sketch(F.when(sku != "", sku)).alias("skus"),
        )
    )


def estimate_reach_by_month(sketches: DataFrame) -> DataFrame:
    """Estimate distinct counts per merchant and month, plus totals with a null `review_month`."""
    return union_all(
        sketches.groupBy(*group_keys).agg(*_reach_estimates())
        for group_keys in (["merchant_id", "review_month"], ["merchant_id"])
    )


def estimate_reach_between(
    sketches: DataFrame, first_month: date, last_month: date
) -> DataFrame:
    """Estimate distinct counts per merchant over an inclusive month range, using only sketches."""
    bounds = (date_literal(month.replace(day=1)) for month in (first_month, last_month))
    sketches_in_range = sketches.filter(F.col("review_month").between(*bounds))
    return sketches_in_range.groupBy("merchant_id").agg(*_reach_estimates())


def estimate_arrival_lag_quantiles(deliveries: DataFrame) -> DataFrame:
    """Estimate per-merchant quantiles of the hours between review creation and fetch."""
    lag_hours = (
        micros_between(F.col("service.created_at"), F.col("fetched_at"))
        / MICROS_PER_HOUR
    )
    quantiles = F.percentile_approx(
        lag_hours, list(LAG_QUANTILES.values()), LAG_ACCURACY
    )
    return (
        deliveries.filter("service.created_at IS NOT NULL")
        .groupBy("request_merchant")
        .agg(
            F.count("*").alias("deliveries"),
            *(quantiles[index].alias(name) for index, name in enumerate(LAG_QUANTILES)),
        )
    )


def find_heavy_hitter_skus(products: DataFrame) -> DataFrame:
    """Find SKUs with a large share of product rows in the 'all' or 'negative' scope.

    Frequent-item sketches are merged in two stages, so no single task receives them all.
    """
    has_negative_rating = is_negative(F.col("rating__rating"))
    scopes = F.when(has_negative_rating, F.lit(["all", "negative"])).otherwise(
        F.lit(["all"])
    )
    partial_sketches = (
        products.filter("product__sku != ''")
        .select(F.explode(scopes).alias("scope"), "product__sku")
        .withColumn("merger", F.spark_partition_id() % SKETCH_MERGE_BUCKETS)
        .groupBy("scope", "merger")
        .agg(
            F.count("*").alias("rows"),
            F.expr(
                f"approx_top_k_accumulate(product__sku, {HEAVY_HITTER_COUNTERS})"
            ).alias("sketch"),
        )
    )
    merged_sketches = partial_sketches.groupBy("scope").agg(
        F.sum("rows").alias("scope_rows"),
        F.expr(f"approx_top_k_combine(sketch, {HEAVY_HITTER_COUNTERS})").alias(
            "sketch"
        ),
    )
    top_skus = F.expr(f"approx_top_k_estimate(sketch, {MAX_HEAVY_HITTERS})")
    return (
        merged_sketches.select(
            "scope",
            F.inline(top_skus).alias("product_sku", "approx_rows"),
            "scope_rows",
        )
    ).filter(F.col("approx_rows") >= HEAVY_HITTER_MIN_SHARE * F.col("scope_rows"))


def _distinct_sketch(value: Column) -> Column:
    # Hash values first, because the sketch would otherwise ignore empty strings.
    return F.hll_sketch_agg(
        F.when(value.isNotNull(), F.xxhash64(value)), HLL_LG_CONFIG_K
    )


def _reach_estimates() -> list[Column]:
    return [
        F.sum("product_rows").alias("product_rows"),
        F.hll_sketch_estimate(F.hll_union_agg("reviews")).alias("approx_reviews"),
        F.hll_sketch_estimate(F.hll_union_agg("skus")).alias("approx_skus"),
    ]
