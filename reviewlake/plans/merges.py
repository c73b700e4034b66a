"""Upserts of parsed deliveries, with merge logs, change counts and review history."""

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from reviewlake import names
from reviewlake.operators.joins import union_all
from reviewlake.operators.nesting import fingerprint, list_length
from reviewlake.operators.ranking import get_latest_per_key
from reviewlake.operators.sequences import build_scd2_versions
from reviewlake.plans import bronze
from reviewlake.plans.options import LoadOptions
from reviewlake.schemas import REVIEW
from reviewlake.storage.warehouse import Warehouse

DELIVERY_ORDER = ("load_id", "delivery_id")


def dedupe_loads(warehouse: Warehouse, deliveries: DataFrame) -> DataFrame:
    """Return the latest delivery per load and url, with the delivery count in `copies`.

    Deliveries with a null url are quarantined.
    """
    with warehouse.transaction() as tx:
        reviews = bronze.prepare_delivered_reviews(deliveries)
        bronze.quarantine_null_keys(tx, names.QUARANTINED_REVIEWS, reviews, "url")
    valid_deliveries = deliveries.filter("url IS NOT NULL").select(
        "load_id",
        "url",
        "delivery_id",
        F.col("service.rating.rating").alias("service_rating"),
        "last_updated_date",
        # Take the array length from a single nested field so the scan can prune the others.
        list_length(F.col("products.rating.rating")).alias("product_rows"),
    )
    return get_latest_per_key(
        valid_deliveries,
        ["load_id", "url"],
        ["delivery_id"],
        F.count("*").alias("copies"),
    )


def merge_deliveries(warehouse: Warehouse, deliveries: DataFrame) -> DataFrame:
    """Upsert deliveries into the review and product tables; store and return the merge log."""
    with warehouse.transaction() as tx:
        changes = bronze.merge_reviews(
            tx, bronze.prepare_delivered_reviews(deliveries), LoadOptions()
        )
        log_entries = _build_merge_log(changes).withColumn(
            "version", F.lit(tx.version + 1)
        )
        merge_log = tx.write(names.MERGE_LOG, log_entries)
        tx.append(names.MERGE_LOG, merge_log)
    return merge_log.read(warehouse.spark).drop("version")


def count_changes(deliveries: DataFrame) -> DataFrame:
    """Count the inserts, updates, unchanged reviews and stale updates from merging each load.

    Documents are compared by fingerprint to avoid shuffling review text. Deduplication leaves at
    most one row per url and load, which bounds the window partition size.
    """
    fingerprints = deliveries.select(
        "url",
        *DELIVERY_ORDER,
        "last_updated_date",
        fingerprint(F.struct(*REVIEW.names), REVIEW).alias("content"),
    )
    latest_per_load = get_latest_per_key(
        fingerprints, ["url", "load_id"], ["delivery_id"], F.count("*").alias("copies")
    )
    window = Window.partitionBy("url").orderBy("load_id")
    with_previous = latest_per_load.withColumn(
        "before", F.lag(F.struct("content", "last_updated_date")).over(window)
    )
    has_key = F.isnotnull("url")
    is_changed = has_key & (F.col("content") != F.col("before.content"))
    is_older = F.col("last_updated_date") < F.col("before.last_updated_date")
    return with_previous.groupBy("load_id").agg(
        F.sum("copies").alias("deliveries"),
        F.sum(F.when(has_key, 0).otherwise(F.col("copies"))).alias("keyless"),
        F.sum(F.when(has_key, F.col("copies") - 1).otherwise(0)).alias("superseded"),
        F.count_if(has_key & F.isnull("before")).alias("inserted"),
        F.count_if(is_changed).alias("changed"),
        F.count_if(has_key & (F.col("content") == F.col("before.content"))).alias(
            "unchanged"
        ),
        F.count_if(is_changed & is_older).alias("stale"),
    )


def build_review_history(deliveries: DataFrame) -> DataFrame:
    """Build the SCD Type 2 history of each url's service rating and moderation status."""
    states = deliveries.filter("url IS NOT NULL").select(
        "url",
        *DELIVERY_ORDER,
        "fetched_at",
        F.col("service.rating.rating").alias("service_rating"),
        "service.moderation_status",
    )
    tracked_columns = ["service_rating", "moderation_status"]
    history = build_scd2_versions(
        states, ["url"], DELIVERY_ORDER, tracked_columns, "fetched_at"
    )
    return history.withColumnRenamed("row_count", "deliveries")


def _build_merge_log(changes: bronze.ReviewChanges) -> DataFrame:
    """Build one log row per merged url, aggregating all four change types together."""
    count_columns = ["reviews_removed", "products_removed", "products_stored"]
    events = union_all(
        [
            changes.added_reviews.selectExpr("url", "_source_id AS delivery_id"),
            changes.removed_reviews.selectExpr("url", "1 AS reviews_removed"),
            changes.removed_products.selectExpr(
                "url", "product__sku", "1 AS products_removed"
            ),
            changes.added_products.selectExpr(
                "url", "product__sku", "1 AS products_stored"
            ),
        ]
    ).fillna(0, count_columns)
    aggs = [
        F.max("delivery_id").alias("delivery_id"),
        *(F.sum(c).alias(c) for c in count_columns),
    ]
    withdrawn_sku = F.when(F.col("products_stored") == 0, F.col("product__sku"))
    action = F.when(F.col("reviews_removed") == 0, "insert").otherwise("update")
    return (
        events.groupBy("url", "product__sku")
        .agg(*aggs)
        .groupBy("url")
        .agg(*aggs, F.count(withdrawn_sku).alias("skus_withdrawn"))
        .select(
            "url",
            "delivery_id",
            action.alias("action"),
            *count_columns,
            "skus_withdrawn",
        )
    )
