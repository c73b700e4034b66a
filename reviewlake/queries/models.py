"""Queries for the silver and gold layers."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from reviewlake import names
from reviewlake.operators.joins import union_all
from reviewlake.operators.views import View
from reviewlake.plans import (
    bronze,
    gold,
    identity,
    merchant_summaries,
    running_summary,
    silver,
)
from reviewlake.plans.options import LoadOptions
from reviewlake.queries.common import (
    DEFAULT_MERCHANT,
    open_bronze_warehouse,
    read_product_reviews,
    scratch_warehouse,
)
from reviewlake.sources.folder import DataFolder
from reviewlake.storage.scratch import Scratch
from reviewlake.storage.table import Table
from reviewlake.storage.warehouse import Warehouse

# Maps each published table and view to its review or product key column.
PUBLISHED_KEYS = {
    names.REVIEWS: "url",
    names.PRODUCTS: "product__sku",
    names.CATALOG: "sku",
    names.STAGED_REVIEWS: "review_id",
    names.STAGED_RATINGS: "product_sku",
    names.PRODUCT_SUMMARY: "product_sku",
    names.RATINGS_SUMMARY: "product_sku",
    names.TOP_PRODUCTS: "product_sku",
}


def stg_reviews(
    spark: SparkSession, data_dir: str, merchant: str = DEFAULT_MERCHANT
) -> DataFrame:
    """Return a merchant's silver reviews view, with business column names and default values."""
    source = DataFolder(spark, data_dir).table("bronze_reviews")
    return _publish_silver_view(
        spark, names.STAGED_REVIEWS, silver.build_reviews_view(merchant), source
    )


def stg_product_ratings(
    spark: SparkSession, data_dir: str, merchant: str = DEFAULT_MERCHANT
) -> DataFrame:
    """Return the silver catalog view, with business column names and the run's merchant."""
    source = DataFolder(spark, data_dir).table("bronze_product_ratings")
    return _publish_silver_view(
        spark, names.STAGED_RATINGS, silver.build_ratings_view(merchant), source
    )


def product_summary(
    spark: SparkSession,
    data_dir: str,
    merchant: str = DEFAULT_MERCHANT,
    warehouse_location: str | None = None,
) -> DataFrame:
    """Build silver and gold from bronze; return the per-product summary, most reviewed first."""
    warehouse = open_bronze_warehouse(
        DataFolder(spark, data_dir), location=warehouse_location
    )
    return gold.build_models(warehouse, merchant)


def publish_layers(
    spark: SparkSession,
    data_dir: str,
    merchant: str = DEFAULT_MERCHANT,
    warehouse_location: str | None = None,
) -> DataFrame:
    """Return the counts a separate session sees after the layers are built, loaded and rebuilt.

    The session queries every published relation by name after each stage. Published files are
    immutable, so the previous stage's counts are reused when Spark resolves a query to the same
    plan over the same files.
    """
    data = DataFolder(spark, data_dir)
    reader_session = spark.newSession()
    warehouse = open_bronze_warehouse(data, location=warehouse_location)
    reader_session.conf.set(
        "spark.sql.shuffle.partitions", spark.conf.get("spark.sql.shuffle.partitions")
    )
    previous_queries: dict[str, DataFrame] = {}

    def compute_counts(previous_counts: DataFrame | None = None) -> DataFrame:
        count_dfs, unchanged_relations = [], []
        for name, key in PUBLISHED_KEYS.items():
            layer, relation = name.split(".")
            # A common key alias lets a table share a scan with a view that only renames the key.
            query = reader_session.sql(
                f"SELECT '{layer}' AS layer, '{relation}' AS relation_name,"
                " count(*) AS row_count, count(DISTINCT row_key) AS distinct_keys,"
                f" {'zeroifnull(sum(review_count))' if layer == 'gold' else 'NULL'} AS review_total"
                f" FROM (SELECT *, {key} AS row_key FROM {warehouse.sql_name(name)})"
            )
            if previous_counts is not None and query.sameSemantics(
                previous_queries[name]
            ):
                unchanged_relations.append(relation)
            else:
                count_dfs.append(query)
            previous_queries[name] = query
        if unchanged_relations:
            count_dfs.append(
                previous_counts.filter(F.col("relation_name").isin(unchanged_relations))
            )
        return Scratch(spark).save(union_all(count_dfs))

    gold.build_models(warehouse, merchant)
    built_counts = compute_counts()
    with warehouse.transaction() as tx:
        bronze.merge_reviews(
            tx,
            bronze.prepare_delivered_reviews(data.read("review_docs")),
            LoadOptions(),
        )
    loaded_counts = compute_counts(built_counts)
    gold.build_models(warehouse, merchant)
    stages = {
        "built": built_counts,
        "loaded": loaded_counts,
        "rebuilt": compute_counts(loaded_counts),
    }
    return union_all(
        df.selectExpr(f"'{stage}' AS stage", "*") for stage, df in stages.items()
    )


def product_ratings_summary(
    spark: SparkSession, data_dir: str, merchant: str = DEFAULT_MERCHANT
) -> DataFrame:
    """Return the gold view of rating metrics per product, highest average first."""
    return _publish_gold_view(
        DataFolder(spark, data_dir), names.RATINGS_SUMMARY, merchant
    )


def top_products_by_reviews(
    spark: SparkSession, data_dir: str, merchant: str = DEFAULT_MERCHANT
) -> DataFrame:
    """Return the gold view of a merchant's five most reviewed products."""
    return _publish_gold_view(DataFolder(spark, data_dir), names.TOP_PRODUCTS, merchant)


def top_products_report(
    spark: SparkSession, data_dir: str, merchant: str = DEFAULT_MERCHANT
) -> DataFrame:
    """Return a merchant's top five products, ranked by review count, then average rating."""
    product_reviews = read_product_reviews(
        DataFolder(spark, data_dir), silver.build_reviews_view(merchant)
    )
    return gold.top_products_report(gold.aggregate_review_metrics(product_reviews))


def top_products_per_merchant(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the top products report for every merchant."""
    product_reviews = read_product_reviews(DataFolder(spark, data_dir))
    return gold.top_products_per_merchant(
        gold.aggregate_review_metrics(product_reviews)
    )


def product_reviews_enriched(
    spark: SparkSession, data_dir: str, merchant: str = DEFAULT_MERCHANT
) -> DataFrame:
    """Enrich a merchant's product reviews with their service review and catalog rating."""
    data = DataFolder(spark, data_dir)
    ratings = silver.build_ratings_view(merchant).of(
        data.read("bronze_product_ratings")
    )
    product_reviews = read_product_reviews(data, silver.build_reviews_view(merchant))
    return gold.enrich_product_reviews(product_reviews, ratings)


def product_summary_all_merchants(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build every merchant's product summary from landed data, using that merchant's catalog."""
    data = DataFolder(spark, data_dir)
    summary = merchant_summaries.rebuild(
        scratch_warehouse(spark),
        data.read("review_docs"),
        data.read("rating_responses"),
    )
    return summary.select(
        *gold.PRODUCT_KEY,
        "product_title",
        "review_count",
        "avg_product_review_rating",
        "avg_service_rating",
        "catalog_rating",
        "rating_delta",
        "overall_sentiment",
    )


def refresh_summary_incremental(spark: SparkSession, data_dir: str) -> DataFrame:
    """Save the summary built from bronze, then refresh only the products the deliveries affect."""
    snapshot = _build_refreshed_warehouse(DataFolder(spark, data_dir)).snapshot()
    return snapshot.read(names.RUNNING_SUMMARY).select(
        *gold.PRODUCT_KEY,
        "review_count",
        "avg_product_review_rating",
        "positive_reviews",
        "negative_reviews",
        "latest_review_date",
        (F.col("refreshed_in") == snapshot.version).alias("refreshed"),
    )


def summary_changes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare each product's count, average and sentiment before and after merging deliveries."""
    warehouse = _build_refreshed_warehouse(DataFolder(spark, data_dir))
    summaries = map(warehouse.read, (names.EARLIER_SUMMARY, names.RUNNING_SUMMARY))
    return running_summary.diff_summaries(*summaries)


def product_summary_current_skus(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the product summary for all merchants, with reviews remapped to current SKUs."""
    data = DataFolder(spark, data_dir)
    responses = data.read("rating_responses")
    reviews = identity.remap_to_current_skus(
        read_product_reviews(data), identity.resolve_redirect_chains(responses)
    )
    return gold.product_summary(
        reviews, merchant_summaries.get_merchant_ratings(responses)
    )


def _build_refreshed_warehouse(data: DataFolder) -> Warehouse:
    warehouse = open_bronze_warehouse(data, with_catalog=False)
    with warehouse.transaction() as tx:
        running_summary.rebuild(tx)
    with warehouse.transaction() as tx:
        tx.replace(names.EARLIER_SUMMARY, tx.tables[names.RUNNING_SUMMARY])
        running_summary.apply_deliveries(tx, data.read("review_docs"))
    return warehouse


def _publish_silver_view(
    spark: SparkSession, name: str, view: View, source: Table
) -> DataFrame:
    warehouse = scratch_warehouse(spark)
    with warehouse.transaction() as tx:
        tx.replace(view.source, source)
        tx.views[name] = view
    return warehouse.published(name)


def _publish_gold_view(data: DataFolder, name: str, merchant: str) -> DataFrame:
    warehouse = open_bronze_warehouse(data)
    gold.build_models(warehouse, merchant)
    return warehouse.published(name)
