"""Rule-based and model-based queries for sentiment and ratings."""

from datetime import date

from pyspark.sql import DataFrame, SparkSession

from reviewlake import names
from reviewlake.learning import models
from reviewlake.learning.keywords import find_keyword_candidates
from reviewlake.parallel import ensure_parallelism
from reviewlake.plans import labels
from reviewlake.queries.common import scratch_warehouse, read_staged_reviews
from reviewlake.sources.folder import DataFolder

TRAIN_BEFORE = date(2024, 10, 1)


def review_sentiment(spark: SparkSession, data_dir: str) -> DataFrame:
    """Label each product review by its rating, falling back to the first keyword in its text."""
    labelled_reviews = labels.label_product_reviews(
        _read_review_products(DataFolder(spark, data_dir))
    )
    return labelled_reviews.select("_row_id", "keyword", "category", "decided_by")


def catalog_sentiment(spark: SparkSession, data_dir: str) -> DataFrame:
    """Label each catalog row by its average rating, falling back to its text."""
    catalog = DataFolder(spark, data_dir).read("bronze_product_ratings")
    return labels.label_catalog(catalog).select("_row_id", "sku", "category")


def sentiment_agreement(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the confusion matrix of keyword-based and rating-based labels per locale."""
    data = DataFolder(spark, data_dir)
    return labels.compute_keyword_confusion_matrix(
        _read_review_products(data), read_staged_reviews(data)
    )


def product_keyword_mentions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count positive and negative keyword mentions per product, with those reviews' ratings."""
    return labels.count_keyword_mentions(
        _read_review_products(DataFolder(spark, data_dir))
    )


def learn_sentiment_keywords(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the 50 words most indicative of positive reviews and the 50 for negative reviews."""
    return find_keyword_candidates(_read_review_products(DataFolder(spark, data_dir)))


def learn_text_sentiment(
    spark: SparkSession, data_dir: str, train_before: date = TRAIN_BEFORE
) -> DataFrame:
    """Train and save a sentiment model on rated texts before `train_before`; label the rest."""
    reviews_with_text = _read_review_products(DataFolder(spark, data_dir)).filter(
        "review != ''"
    )
    train_df, scoring_df = models.split_by_cutoff_date(reviews_with_text, train_before)
    model = scratch_warehouse(spark).save(
        names.SENTIMENT_MODEL, models.train_sentiment(train_df)
    )
    return models.predict_sentiment(model, scoring_df)


def predict_missing_ratings(
    spark: SparkSession, data_dir: str, train_before: date = TRAIN_BEFORE
) -> DataFrame:
    """Train and save a rating model on rated rows before `train_before`; score the rest."""
    data = DataFolder(spark, data_dir)
    reviews = data.read("bronze_reviews")
    train_df, scoring_df = models.split_by_cutoff_date(
        _read_review_products(data), train_before
    )
    model = scratch_warehouse(spark).save(
        names.RATING_MODEL, models.train_rating(train_df, reviews)
    )
    return models.predict_rating(model, scoring_df, reviews)


def _read_review_products(data: DataFolder) -> DataFrame:
    return ensure_parallelism(data.read("bronze_review_products"))
