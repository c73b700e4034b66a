"""Queries over landed review pages."""

from pyspark.sql import DataFrame, SparkSession

from reviewlake import names
from reviewlake.plans import archive
from reviewlake.queries.common import DEFAULT_MERCHANT, scratch_warehouse
from reviewlake.sources import pages
from reviewlake.sources.folder import DataFolder


def paged_scan(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read each listing's reviews from page 1 up to its reported page count or the load's limit."""
    data = DataFolder(spark, data_dir)
    return pages.scan_listings(
        data.read("review_pages"), data.read("load_runs"), ["url"]
    )


def source_filter(
    spark: SparkSession, data_dir: str, merchant: str = DEFAULT_MERCHANT
) -> DataFrame:
    """Return the reviews requested for a merchant, filtered to their load's date range."""
    data = DataFolder(spark, data_dir)
    review_pages = data.read("review_pages")
    loads = data.read("load_runs")
    return pages.read_reviews_within_load_bounds(review_pages, loads, merchant).select(
        "fetch_id", "review_idx", "load_id", "url", "service.created_at"
    )


def unwrap_review_pages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Explode the readable pages into one flat, typed row per review."""
    return pages.explode_flat_reviews(DataFolder(spark, data_dir).read("review_pages"))


def page_quarantine(spark: SparkSession, data_dir: str) -> DataFrame:
    """Quarantine unreadable fetches with their response bodies.

    Return each failure reason and whether another fetch recovered the page.
    """
    unreadable_pages = pages.find_unreadable_pages(
        DataFolder(spark, data_dir).read("review_pages")
    )
    quarantined_pages = scratch_warehouse(spark).save(
        names.QUARANTINED_PAGES, unreadable_pages
    )
    return quarantined_pages.select(
        "fetch_id", "load_id", "listing_id", "page", "reason", "recovered"
    )


def listing_completeness(spark: SparkSession, data_dir: str) -> DataFrame:
    """Check whether all expected pages landed for each listing, and count duplicate reviews."""
    return pages.compute_listing_completeness(
        DataFolder(spark, data_dir).read("review_pages")
    )


def infer_field_types(spark: SparkSession, data_dir: str) -> DataFrame:
    """Infer the landed review JSON schema: each field, its type and the first load to have it."""
    return archive.infer_review_schema(DataFolder(spark, data_dir).read("review_pages"))
