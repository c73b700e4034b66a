"""Reports and approximate metrics for products, merchants and reviews."""

from datetime import date

from pyspark.sql import DataFrame, SparkSession

from reviewlake import names
from reviewlake.plans import identity, insights, monitoring
from reviewlake.queries.common import (
    STORED_UNTIL,
    read_product_reviews,
    scratch_warehouse,
    read_staged_reviews,
)
from reviewlake.sources.folder import DataFolder


def recent_vs_catalog_rating(
    spark: SparkSession, data_dir: str, before: date = STORED_UNTIL
) -> DataFrame:
    """Compare each product's ratings over the last 7, 30, 90 and 365 days to its catalog rating."""
    data = DataFolder(spark, data_dir)
    catalog = data.read("bronze_product_ratings")
    return insights.compare_recent_to_catalog(
        read_product_reviews(data), catalog, before
    )


def product_monthly_trend(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each product's monthly review count, rating and sentiment."""
    return insights.compute_monthly_trend(
        read_product_reviews(DataFolder(spark, data_dir))
    )


def reliably_best_products(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each merchant's top five products by Bayesian average, adjusting for few ratings."""
    return insights.rank_by_bayesian_average(
        read_product_reviews(DataFolder(spark, data_dir))
    )


def merchant_service_scorecard(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report service ratings, verification and moderation per merchant and locale, with totals."""
    return insights.build_service_scorecard(
        read_staged_reviews(DataFolder(spark, data_dir))
    )


def most_helpful_reviews(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each product's most helpful positive and most helpful negative written review."""
    return insights.get_most_helpful_reviews(
        read_product_reviews(DataFolder(spark, data_dir))
    )


def co_reviewed_products(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return product pairs that are reviewed together, and how often both are rated negatively."""
    return insights.find_co_reviewed_pairs(
        DataFolder(spark, data_dir).read("bronze_review_products")
    )


def review_identity_groups(spark: SparkSession, data_dir: str) -> DataFrame:
    """Group stored rows that represent the same review across url and service id changes."""
    return identity.group_connected_reviews(
        DataFolder(spark, data_dir).read("bronze_reviews")
    )


def repeat_inflation(spark: SparkSession, data_dir: str) -> DataFrame:
    """Measure the impact of duplicate reviews on each product's row count and rating."""
    data = DataFolder(spark, data_dir)
    products = data.read("bronze_review_products")
    reviews = data.read("bronze_reviews")
    return identity.repeat_inflation(products, reviews)


def approx_monthly_reach(spark: SparkSession, data_dir: str) -> DataFrame:
    """Persist monthly sketches and estimate each merchant's distinct reviews and SKUs from them."""
    sketches = monitoring.build_monthly_reach_sketches(
        read_product_reviews(DataFolder(spark, data_dir))
    )
    return monitoring.estimate_reach_by_month(
        scratch_warehouse(spark).save(names.REACH_SKETCHES, sketches)
    )


def approx_arrival_lag_quantiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate review arrival lag quantiles, which indicate the lookback window a load needs."""
    return monitoring.estimate_arrival_lag_quantiles(
        DataFolder(spark, data_dir).read("review_docs")
    )


def approx_heavy_skus(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find SKUs that account for at least 0.2% of all product reviews or of negative reviews."""
    return monitoring.find_heavy_hitter_skus(
        DataFolder(spark, data_dir).read("bronze_review_products")
    )
