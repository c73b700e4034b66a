"""Reports on products and merchants, over the silver product reviews and staged reviews."""

from collections.abc import Sequence
from datetime import date, timedelta

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from reviewlake.functions.calendar import (
    MICROS_PER_DAY,
    micros_between,
    utc_midnight,
    utc_month,
)
from reviewlake.functions.ratings import is_negative, is_off_scale, sentiment_count_aggs
from reviewlake.functions.sentiment import overall_sentiment, rating_sentiment
from reviewlake.operators.cooccurrence import count_cooccurrences
from reviewlake.operators.joins import null_safe_join
from reviewlake.operators.nesting import explode_fields
from reviewlake.operators.ranking import top_n_per_group
from reviewlake.operators.sequences import as_of_join
from reviewlake.plans.gold import PRODUCT_KEY, TOP_COUNT
from reviewlake.sources.lookups import ANSWER_ORDER, read_answers

PERIOD_DAYS = (7, 30, 90, 365)
PRIOR_RATINGS = 10


def compare_recent_to_catalog(
    product_reviews: DataFrame,
    catalog: DataFrame,
    end_date: date,
    periods: Sequence[int] = PERIOD_DAYS,
) -> DataFrame:
    """Compare each product's average rating per lookback period with its catalog rating.

    All periods end at `end_date` (UTC, exclusive). They are unpivoted only in the last step, to
    avoid shuffling each row once per period.
    """
    created_at, periods = F.col("review_created_at"), sorted(set(periods))
    start = utc_midnight(end_date - timedelta(days=max(periods)))
    end = utc_midnight(end_date)
    recent_reviews = product_reviews.filter("product_sku != ''").filter(
        (created_at >= start) & (created_at < end)
    )
    age_micros = micros_between(created_at, end)
    shortest_period = F.coalesce(
        *(F.when(age_micros <= days * MICROS_PER_DAY, days) for days in periods)
    )
    period_metrics = _aggregate_period_metrics(
        recent_reviews.withColumn("shortest_period", shortest_period), periods
    )
    stack_args = (
        arg
        for days in periods
        for arg in (F.lit(days), f"reviews_{days}", f"mean_{days}")
    )
    stacked_columns = ("period_days", "review_count", "avg_rating")
    rating_delta = (F.col("avg_rating") - F.col("catalog_rating")).alias("rating_delta")
    return (
        period_metrics.join(get_max_catalog_ratings(catalog), "product_sku", "left")
        .select("*", F.stack(F.lit(len(periods)), *stack_args).alias(*stacked_columns))
        .filter("shortest_period <= period_days")
        .select(*PRODUCT_KEY, *stacked_columns, "catalog_rating", rating_delta)
    )


def get_max_catalog_ratings(catalog: DataFrame) -> DataFrame:
    """Return the maximum rating for each non-null `product_sku` as `catalog_rating`."""
    by_sku = catalog.filter("sku IS NOT NULL").groupBy(
        F.col("sku").alias("product_sku")
    )
    return by_sku.agg(F.max("rating").alias("catalog_rating"))


def compute_monthly_trend(product_reviews: DataFrame) -> DataFrame:
    """Compute review metrics per product and UTC month.

    Rows are aggregated first, so the window functions process one row per product and month.
    """
    rating = F.col("product_review_rating")
    month = F.col("review_month")
    monthly_totals = (
        product_reviews.filter("product_sku != '' AND review_created_at IS NOT NULL")
        .groupBy(
            *PRODUCT_KEY, utc_month(F.col("review_created_at")).alias("review_month")
        )
        .agg(
            F.count_distinct("service_id").alias("review_count"),
            F.sum(rating.cast("double")).alias("rating_sum"),
            F.count(rating).alias("ratings"),
            *sentiment_count_aggs(rating),
        )
    )
    window = Window.partitionBy(*PRODUCT_KEY).orderBy(month)
    monthly_avg = F.try_divide("rating_sum", "ratings")
    running_avg = F.try_divide(
        F.sum("rating_sum").over(window), F.sum("ratings").over(window)
    )
    is_consecutive = F.lag(month).over(window) == F.add_months(month, -1)
    sentiment = overall_sentiment(F.col("positive_reviews"), F.col("negative_reviews"))
    return monthly_totals.select(
        *PRODUCT_KEY,
        month,
        "review_count",
        monthly_avg.alias("avg_rating"),
        running_avg.alias("running_avg_rating"),
        F.when(is_consecutive, monthly_avg - F.lag(monthly_avg).over(window)).alias(
            "rating_change"
        ),
        sentiment.alias("overall_sentiment"),
    )


def rank_by_bayesian_average(
    product_reviews: DataFrame, prior_ratings: int = PRIOR_RATINGS
) -> DataFrame:
    """Return each merchant's top five products by Bayesian average rating.

    The prior is `prior_ratings` ratings at the merchant's mean, which keeps products with only a
    few high ratings from dominating. Only ratings from 1 to 5 are included.
    """
    rating = F.col("product_review_rating")
    product_totals = (
        product_reviews.filter((F.col("product_sku") != "") & ~is_off_scale(rating))
        .groupBy(*PRODUCT_KEY)
        .agg(F.count("*").alias("ratings"), F.sum(rating).alias("stars"))
    )
    merchant_means = product_totals.groupBy("merchant_id").agg(
        (F.sum("stars") / F.sum("ratings")).alias("merchant_mean")
    )
    adjusted_sum = F.col("stars") + prior_ratings * F.col("merchant_mean")
    scored = null_safe_join(
        product_totals, merchant_means, ["merchant_id"], "inner"
    ).select(
        *PRODUCT_KEY,
        "ratings",
        (F.col("stars") / F.col("ratings")).alias("avg_rating"),
        (adjusted_sum / (F.col("ratings") + prior_ratings)).alias("adjusted_rating"),
    )
    order_by = [F.desc("adjusted_rating"), F.asc("product_sku")]
    return top_n_per_group(scored, ["merchant_id"], order_by, TOP_COUNT)


def build_service_scorecard(staged_reviews: DataFrame) -> DataFrame:
    """Aggregate service metrics per merchant and locale, plus merchant totals (null locale)."""
    group_keys = ["merchant_id", "review_locale"]
    return staged_reviews.groupingSets([group_keys, ["merchant_id"]], *group_keys).agg(
        F.count("*").alias("review_rows"),
        F.count_distinct("service_id").alias("review_count"),
        F.avg("service_rating").alias("avg_service_rating"),
        *sentiment_count_aggs(F.col("service_rating")),
        F.count_if(F.col("verification_state") == "unverified").alias(
            "unverified_reviews"
        ),
        F.count_if(F.col("moderation_status") == "unmoderated").alias(
            "unmoderated_reviews"
        ),
        F.sum("helpful_votes").alias("helpful_votes"),
    )


def get_most_helpful_reviews(product_reviews: DataFrame) -> DataFrame:
    """Return each product's top positive and top negative review by helpful votes.

    Reviews without text are excluded. Ties go to the most recent review.
    """
    text_reviews = product_reviews.filter(
        "product_sku != '' AND product_review_text != '' AND product_review_rating != 3"
    ).withColumn("side", rating_sentiment(F.col("product_review_rating")))
    group_keys = [*PRODUCT_KEY, "side"]
    order_by = [
        F.desc("helpful_votes"),
        F.desc_nulls_last("review_created_at"),
        "product_row_id",
    ]
    return top_n_per_group(text_reviews, group_keys, order_by, 1).selectExpr(
        *group_keys,
        "product_row_id",
        "review_id",
        "helpful_votes",
        "product_review_text AS review_text",
    )


def find_co_reviewed_pairs(products: DataFrame) -> DataFrame:
    """Find SKU pairs that co-occur in at least two reviews.

    `both_negative` counts the reviews that rate both SKUs negatively. `overlap` is the Jaccard
    similarity: reviews that list both SKUs divided by reviews that list either.
    """
    basket_items = products.filter(
        "_parent_id IS NOT NULL AND product__sku != ''"
    ).select(
        F.col("_parent_id").alias("basket"),
        F.col("product__sku").alias("item"),
        is_negative(F.col("rating__rating")).eqNullSafe(True).alias("marked"),
    )
    return count_cooccurrences(basket_items).selectExpr(
        "item_a AS sku_a",
        "item_b AS sku_b",
        "together AS reviews_together",
        "both_marked AS both_negative",
        "together / (baskets_a + baskets_b - together) AS overlap",
    )


def join_point_in_time_ratings(
    deliveries: DataFrame, responses: DataFrame
) -> DataFrame:
    """Join each delivered product review to the merchant's catalog rating as of `created_at`."""
    products = explode_fields(
        deliveries.select("delivery_id", "request_merchant", "products"),
        "products",
        sku="product.sku",
        created_at="created_at",
        product_rating="rating.rating",
    )
    join_keys = ["request_merchant", "sku"]
    catalog_ratings = read_answers(responses).select(
        *join_keys, "fetched_at", *ANSWER_ORDER, "rating"
    )
    joined = as_of_join(
        products, catalog_ratings, join_keys, "created_at", "fetched_at", ANSWER_ORDER
    )
    return joined.selectExpr(
        "delivery_id",
        "list_idx",
        "sku AS product_sku",
        "response_id",
        "rating AS catalog_rating",
        "product_rating - rating AS rating_delta",
    )


def _aggregate_period_metrics(df: DataFrame, periods: Sequence[int]) -> DataFrame:
    """Return one row per product with `shortest_period`, `reviews_<days>` and `mean_<days>`.

    The periods are nested, so a row belongs to its `shortest_period` and to all longer ones. Rows
    are pre-aggregated per service review, which avoids skew from popular products.
    """
    rating = F.col("product_review_rating").cast("double")
    shortest_period = F.min("shortest_period").alias("shortest_period")
    review_aggs = [shortest_period]
    product_aggs = [shortest_period]
    for days in periods:
        in_period = F.col("shortest_period") <= days
        review_aggs += [
            F.sum(F.when(in_period, rating)).alias(f"stars_{days}"),
            F.count(F.when(in_period, rating)).alias(f"ratings_{days}"),
        ]
        product_aggs += [
            F.count(F.when(in_period, F.col("service_id"))).alias(f"reviews_{days}"),
            F.try_divide(F.sum(f"stars_{days}"), F.sum(f"ratings_{days}")).alias(
                f"mean_{days}"
            ),
        ]
    review_totals = df.groupBy(*PRODUCT_KEY, "service_id").agg(*review_aggs)
    return review_totals.groupBy(*PRODUCT_KEY).agg(*product_aggs)
