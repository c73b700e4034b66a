"""Streaming queries, each run until it has processed all available files in the data folder."""

from pyspark.sql import DataFrame, SparkSession

from reviewlake import names
from reviewlake.plans import bronze, gold
from reviewlake.queries.common import scratch_warehouse
from reviewlake.sources.folder import DataFolder
from reviewlake.storage.warehouse import Snapshot
from reviewlake.streaming import loads, lookups, monitors
from reviewlake.streaming.sink import StreamJob


def stream_ingest_pages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Merge pages into bronze as they land and return the bronze reviews."""
    snapshot = _run_stream_to_completion(
        loads.merge_pages(DataFolder(spark, data_dir).stream("review_pages"))
    )
    return bronze.read_reviews_with_product_counts(snapshot).selectExpr(
        "url",
        "_load_id AS load_id",
        "_source_id AS fetch_id",
        "merchant__identifier",
        "service__id",
        "service__rating__rating",
        "service__helpful_votes",
        "last_updated_date",
        "product_rows",
    )


def stream_product_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Incrementally refresh the per-product summary as new and updated reviews arrive."""
    snapshot = _run_stream_to_completion(
        loads.refresh_summary(DataFolder(spark, data_dir).stream("review_docs"))
    )
    return snapshot.read(names.RUNNING_SUMMARY).select(
        *gold.PRODUCT_KEY,
        "product_title",
        "review_count",
        "avg_product_review_rating",
        "positive_reviews",
        "negative_reviews",
        "latest_review_date",
    )


def stream_catalog_upsert(spark: SparkSession, data_dir: str) -> DataFrame:
    """Upsert lookup responses into each merchant's catalog as they arrive."""
    responses = DataFolder(spark, data_dir).stream("rating_responses")
    snapshot = _run_stream_to_completion(
        loads.merge_catalog(responses, per_merchant=True)
    )
    return snapshot.read(names.CATALOG).selectExpr(
        "request_merchant",
        "sku",
        "_load_id AS load_id",
        "_source_id AS response_id",
        "request_sku",
        "since_period",
        "title",
        "rating",
    )


def stream_sku_requests(spark: SparkSession, data_dir: str) -> DataFrame:
    """Enqueue each SKU the first time it appears in a load and return the lookup queue."""
    snapshot = _run_stream_to_completion(
        lookups.queue_requests(DataFolder(spark, data_dir).stream("review_docs"))
    )
    return snapshot.read(names.LOOKUP_QUEUE).withColumnRenamed(
        "request_sku", "product_sku"
    )


def stream_lookup_match(spark: SparkSession, data_dir: str) -> DataFrame:
    """Join streaming product reviews to their catalog lookup results from a second stream."""
    data = DataFolder(spark, data_dir)
    job = lookups.match_answers(
        data.stream("review_docs"), data.stream("rating_responses")
    )
    matches = _run_stream_to_completion(job).read(names.LOOKUP_MATCHES)
    return matches.selectExpr(
        "delivery_id",
        "list_idx",
        "response_id",
        "answer_idx",
        "request_sku AS product_sku",
        "product_rating",
        "returned_sku",
        "catalog_rating",
    )


def stream_daily_sentiment(spark: SparkSession, data_dir: str) -> DataFrame:
    """Aggregate service reviews and sentiment by creation date, including late-arriving reviews."""
    job = monitors.aggregate_daily_sentiment(
        DataFolder(spark, data_dir).stream("review_docs")
    )
    return _run_stream_to_completion(job).read(names.DAILY_SENTIMENT)


def stream_quality_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count row-level check failures in incoming reviews per load and merchant."""
    job = monitors.count_quality_failures(
        DataFolder(spark, data_dir).stream("review_docs")
    )
    return _run_stream_to_completion(job).read(names.ARRIVAL_QUALITY)


def stream_negative_alerts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Emit one alert per negative review of a product that the stored catalog rates as positive."""
    data = DataFolder(spark, data_dir)
    job = monitors.alert_on_negative_reviews(
        data.stream("review_docs"), data.read("bronze_product_ratings")
    )
    return _run_stream_to_completion(job).read(names.NEGATIVE_ALERTS)


def _run_stream_to_completion(job: StreamJob) -> Snapshot:
    warehouse = scratch_warehouse(job.rows.sparkSession)
    job.catch_up(warehouse)
    return warehouse.snapshot()
