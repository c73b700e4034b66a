"""End-to-end pipeline runs, from landed responses to reports."""

from datetime import date

from pyspark.sql import DataFrame, SparkSession

from reviewlake.plans import gold, runs
from reviewlake.plans.ingest import ingest
from reviewlake.plans.options import LoadOptions
from reviewlake.queries.common import LANDED_UNTIL, DEFAULT_MERCHANT, scratch_warehouse
from reviewlake.sources.folder import DataFolder
from reviewlake.storage.warehouse import Warehouse


def run_end_to_end(
    spark: SparkSession,
    data_dir: str,
    merchant: str = DEFAULT_MERCHANT,
    options: LoadOptions = LoadOptions(),
    warehouse_location: str | None = None,
    today: date = LANDED_UNTIL,
) -> DataFrame:
    """Load, model, check and report; return the merchant's stored summary, even if checks fail."""
    data = DataFolder(spark, data_dir)
    warehouse = (
        Warehouse(spark, warehouse_location)
        if warehouse_location
        else scratch_warehouse(spark)
    )
    responses = data.read("rating_responses") if options.include_ratings else None
    pages = data.read("review_pages")
    result = runs.run_for_merchant(
        warehouse, merchant, pages, responses, options, today
    )
    return result.summary.select(
        "product_sku",
        "product_title",
        "review_count",
        "avg_product_review_rating",
        "catalog_rating",
        "rating_delta",
        "overall_sentiment",
    )


def run_gated_reports(
    spark: SparkSession, data_dir: str, today: date = LANDED_UNTIL
) -> DataFrame:
    """Return each merchant's quality gate result and, if it passed, its top five products.

    A `place` of 0 means the merchant has no report.
    """
    data = DataFolder(spark, data_dir)
    pages = data.read("review_pages")
    responses = data.read("rating_responses")
    reports = runs.run_for_all_merchants(
        scratch_warehouse(spark), pages, responses, today=today
    )
    return reports.selectExpr(
        "merchant_id AS request_merchant",
        "passed",
        "coalesce(place, 0) AS place",
        "product_sku",
        "review_count",
    )


def run_without_ratings(
    spark: SparkSession, data_dir: str, merchant: str = DEFAULT_MERCHANT
) -> DataFrame:
    """Ingest with rating lookups disabled and return the product summary without catalog data."""
    warehouse = scratch_warehouse(spark)
    pages = DataFolder(spark, data_dir).read("review_pages")
    ingest(warehouse, pages, None, LoadOptions(include_ratings=False))
    return gold.build_models(warehouse, merchant).select(
        "product_sku",
        "review_count",
        "avg_service_rating",
        "reviews_with_text",
        "first_review_date",
        "latest_review_date",
        "catalog_rating",
        "rating_delta",
    )
