"""Streaming jobs that monitor incoming reviews.

The counts are streaming aggregations. They have no watermark because reviews can arrive months late
and must still be counted; their state is one small row per merchant and day or load.
"""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from reviewlake import names
from reviewlake.functions.calendar import MICROS_PER_HOUR, micros_between, utc_day
from reviewlake.functions.ratings import (
    is_negative,
    is_off_scale,
    is_positive,
    sentiment_count_aggs,
)
from reviewlake.operators.checks import ERROR, PASS
from reviewlake.operators.joins import null_safe_join
from reviewlake.operators.nesting import explode_fields, list_length
from reviewlake.plans.insights import get_max_catalog_ratings
from reviewlake.storage.warehouse import Transaction
from reviewlake.streaming.sink import StreamJob

LOAD_INTERVAL_HOURS = 168


def aggregate_daily_sentiment(
    deliveries: DataFrame, late_hours: int = LOAD_INTERVAL_HOURS
) -> StreamJob:
    """Aggregate service review counts, sentiment and late arrivals by merchant and UTC creation day."""
    created_at = F.col("service.created_at")
    rating = F.col("service.rating.rating")
    is_late = (
        micros_between(created_at, F.col("fetched_at")) > late_hours * MICROS_PER_HOUR
    )
    daily_sentiment = (
        deliveries.filter(created_at.isNotNull())
        .groupBy("request_merchant", utc_day(created_at).alias("review_day"))
        .agg(
            F.count("*").alias("deliveries"),
            *sentiment_count_aggs(rating),
            F.avg(rating).alias("avg_service_rating"),
            F.count_if(is_late).alias("late_deliveries"),
        )
    )
    return _upsert_groups(
        names.DAILY_SENTIMENT, daily_sentiment, ["request_merchant", "review_day"]
    )


def count_quality_failures(deliveries: DataFrame) -> StreamJob:
    """Count row-level data quality check failures per load and merchant."""
    is_future_update = utc_day(F.col("last_updated_date")) > utc_day(
        F.col("fetched_at")
    )
    failure_aggs = {
        "null_urls": F.count_if(F.isnull("url")),
        "bad_service_ratings": F.count_if(is_off_scale(F.col("service.rating.rating"))),
        "future_updates": F.count_if(is_future_update),
        "null_skus": _count_elements(F.filter("products.product.sku", F.isnull)),
        "bad_product_ratings": _count_elements(
            F.filter("products.rating.rating", is_off_scale)
        ),
    }
    keys = ["load_id", "request_merchant"]
    counts = deliveries.groupBy(*keys).agg(
        F.count("*").alias("deliveries"),
        *(count.alias(name) for name, count in failure_aggs.items()),
    )
    status = F.when(F.greatest(*failure_aggs) == 0, PASS).otherwise(ERROR)
    return _upsert_groups(
        names.ARRIVAL_QUALITY, counts.withColumn("status", status), keys
    )


def alert_on_negative_reviews(deliveries: DataFrame, catalog: DataFrame) -> StreamJob:
    """Alert once per review and product when its rating is negative but the catalog's is positive."""
    keys = ["url", "product_sku"]
    products = explode_fields(
        deliveries, "products", product_sku="product.sku", rating="rating.rating"
    )
    negative_reviews = products.filter(
        F.isnotnull("url") & is_negative(F.col("rating"))
    ).select(*keys)
    highly_rated_products = get_max_catalog_ratings(catalog).filter(
        is_positive(F.col("catalog_rating"))
    )

    def process_batch(tx: Transaction, batch_df: DataFrame) -> None:
        alerts = null_safe_join(
            batch_df.distinct(), highly_rated_products, ["product_sku"], "inner"
        )
        tx.append_new(names.NEGATIVE_ALERTS, alerts, keys)

    return StreamJob(names.NEGATIVE_ALERTS, negative_reviews, process_batch)


def _count_elements(array_col: Column) -> Column:
    return F.sum(list_length(array_col))


def _upsert_groups(table: str, aggregated_df: DataFrame, keys: list[str]) -> StreamJob:
    def process_batch(tx: Transaction, updates_df: DataFrame) -> None:
        tx.upsert(table, updates_df, keys)

    return StreamJob(table, aggregated_df, process_batch, aggregates=True)
