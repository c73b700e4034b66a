"""Ingestion and maintenance queries for the bronze tables."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import BooleanType

from reviewlake import names
from reviewlake.functions.json_leaves import count_undeclared_elements
from reviewlake.operators.joins import union_all
from reviewlake.operators.nesting import PATH_SEPARATOR, flatten, unnest
from reviewlake.plans import archive, bronze, ingest, merges, replay, upkeep
from reviewlake.plans.options import APPEND, MERGE, REPLACE, LoadOptions
from reviewlake.queries.common import open_bronze_warehouse, scratch_warehouse
from reviewlake.schemas import BRONZE_REVIEWS, STRING, TIMESTAMP
from reviewlake.sources.folder import DataFolder
from reviewlake.storage.warehouse import Snapshot, Warehouse

BATCH_ID = "landed"


def ingest_merge(spark: SparkSession, data_dir: str) -> DataFrame:
    """Upsert landed reviews by url and lookup results by SKU, and return the bronze rows."""
    return _ingest_landed(DataFolder(spark, data_dir), MERGE)


def ingest_replace(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run a full refresh from the landed responses and return the bronze rows."""
    return _ingest_landed(DataFolder(spark, data_dir), REPLACE)


def ingest_append(spark: SparkSession, data_dir: str) -> DataFrame:
    """Append landed reviews and lookup results regardless of keys, and return the bronze rows."""
    return _ingest_landed(DataFolder(spark, data_dir), APPEND)


def ingest_catalog_ratings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Ingest the lookup results for all delivered reviews and return the labelled catalog."""
    data = DataFolder(spark, data_dir)
    warehouse = scratch_warehouse(spark)
    ingest.ingest_catalog(
        warehouse, data.read("review_docs"), data.read("rating_responses")
    )
    return warehouse.read(names.CATALOG).selectExpr(
        "sku", "_load_id AS load_id", "request_sku", "title", "rating", "category"
    )


def replay_load_history(spark: SparkSession, data_dir: str) -> DataFrame:
    """Replay every load in its own write mode and return the stored deliveries."""
    data = DataFolder(spark, data_dir)
    warehouse = scratch_warehouse(spark)
    replay.replay_deliveries(
        warehouse, data.read("review_docs"), data.read("load_runs")
    )
    return bronze.read_reviews_with_product_counts(warehouse.snapshot()).selectExpr(
        "_source_id AS delivery_id",
        "_load_id AS load_id",
        "url",
        "service__rating__rating AS service_rating",
        "product_rows",
    )


def replay_landed_loads(spark: SparkSession, data_dir: str) -> DataFrame:
    """Replay all landed loads from scratch with their own options and return the bronze rows."""
    return bronze.build_inventory(
        _replay_and_snapshot(DataFolder(spark, data_dir), scratch_warehouse(spark))
    )


def ingest_undeclared_fields(spark: SparkSession, data_dir: str) -> DataFrame:
    """Replay every load in its own write mode and return the bronze values outside the schema."""
    snapshot = _replay_and_snapshot(
        DataFolder(spark, data_dir), scratch_warehouse(spark), modes_only=True
    )
    return bronze.read_undeclared_values(snapshot)


def load_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Replay each landed load in its own mode and report its input and changes per bronze table."""
    data = DataFolder(spark, data_dir)
    return _replay_and_snapshot(
        data, open_bronze_warehouse(data), modes_only=True
    ).read(names.LOAD_REPORTS)


def flatten_reviews(spark: SparkSession, data_dir: str) -> DataFrame:
    """Flatten each delivery into a bronze review row."""
    reviews = bronze.prepare_delivered_reviews(
        DataFolder(spark, data_dir).read("review_docs")
    )
    return flatten(reviews).selectExpr(
        "_source_id AS delivery_id", *BRONZE_REVIEWS.names
    )


def unnest_review_products(spark: SparkSession, data_dir: str) -> DataFrame:
    """Unnest delivered products into bronze product rows linked to their `flatten_reviews` row."""
    reviews = bronze.prepare_delivered_reviews(
        DataFolder(spark, data_dir).read("review_docs")
    )
    products = unnest(reviews, "products", keep=["_source_id"])
    return products.withColumnRenamed("_source_id", "delivery_id").select(
        "delivery_id", "_list_idx", *products.drop("_source_id", "_list_idx").columns
    )


def evolve_schema(spark: SparkSession, data_dir: str) -> DataFrame:
    """Archive the landed reviews with all their fields, and read back the newly added fields."""
    warehouse = scratch_warehouse(spark)
    archive.append_reviews(
        warehouse, DataFolder(spark, data_dir).read("review_pages"), BATCH_ID
    )
    reviews = warehouse.read(names.REVIEW_ARCHIVE)
    added_fields = {
        ("channel",): STRING,
        ("service", "reply", "author"): STRING,
        ("service", "reply", "resolved"): BooleanType(),
        ("service", "reply", "created_at"): TIMESTAMP,
    }
    return reviews.select(
        F.col("_source_id").alias("fetch_id"),
        F.col("_source_idx").alias("review_idx"),
        F.col("_load_id").alias("load_id"),
        "url",
        *(
            archive.get_archived_field(reviews, path, data_type).alias(
                PATH_SEPARATOR.join(path)
            )
            for path, data_type in added_fields.items()
        ),
        count_undeclared_elements(("products", None, "media", None)).alias(
            "media_rows"
        ),
    )


def dedupe_batch(spark: SparkSession, data_dir: str) -> DataFrame:
    """Deduplicate each load, keeping the last delivery per url."""
    deliveries = DataFolder(spark, data_dir).read("review_docs")
    return merges.dedupe_loads(scratch_warehouse(spark), deliveries)


def merge_review_docs(spark: SparkSession, data_dir: str) -> DataFrame:
    """Upsert the deliveries into the bronze tables and return what each upsert replaced."""
    data = DataFolder(spark, data_dir)
    warehouse = open_bronze_warehouse(data, with_catalog=False)
    return merges.merge_deliveries(warehouse, data.read("review_docs"))


def merge_change_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the reviews each load inserts, updates, leaves unchanged or reverts to a stale copy."""
    return merges.count_changes(DataFolder(spark, data_dir).read("review_docs"))


def review_history(spark: SparkSession, data_dir: str) -> DataFrame:
    """Persist the history of each review's rating and moderation status, which merges overwrite."""
    history = merges.build_review_history(
        DataFolder(spark, data_dir).read("review_docs")
    )
    return scratch_warehouse(spark).save(names.REVIEW_HISTORY, history)


def load_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Persist the row and key counts per load for each bronze table."""
    data = DataFolder(spark, data_dir)
    audit = upkeep.load_audit(
        data.read("bronze_reviews"),
        data.read("bronze_review_products"),
        data.read("bronze_product_ratings"),
        data.read("load_runs"),
    )
    return scratch_warehouse(spark).save(names.LOAD_AUDIT, audit)


def field_fill_rates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute fill rates per load to detect review and product fields that stop being populated."""
    data = DataFolder(spark, data_dir)
    return upkeep.compute_fill_rates(
        data.read("bronze_reviews"), data.read("bronze_review_products")
    )


def compact_bronze(spark: SparkSession, data_dir: str) -> DataFrame:
    """Quarantine duplicates and orphans, and return the remaining bronze rows with their keys."""
    warehouse = open_bronze_warehouse(DataFolder(spark, data_dir))
    upkeep.compact(warehouse)
    snapshot = warehouse.snapshot()
    reviews = snapshot.read(names.REVIEWS)
    products = bronze.join_parent_reviews(snapshot.read(names.PRODUCTS), reviews)
    return union_all(
        df.select(
            F.lit(table).alias("table_name"), "_row_id", F.col(key).alias("row_key")
        )
        for table, df, key in (
            ("bronze_reviews", reviews, "url"),
            ("bronze_review_products", products, "url"),
            ("bronze_product_ratings", snapshot.read(names.CATALOG), "sku"),
        )
    )


def _ingest_landed(data: DataFolder, mode: str) -> DataFrame:
    options = LoadOptions(mode, batch_id=BATCH_ID)
    warehouse = open_bronze_warehouse(data)
    ingest.ingest(
        warehouse, data.read("review_pages"), data.read("rating_responses"), options
    )
    return bronze.build_inventory(warehouse.snapshot())


def _replay_and_snapshot(
    data: DataFolder, warehouse: Warehouse, modes_only: bool = False
) -> Snapshot:
    landed_dfs = data.read("review_pages"), data.read("rating_responses")
    replay.replay_landed(warehouse, *landed_dfs, data.read("load_runs"), modes_only)
    return warehouse.snapshot()
