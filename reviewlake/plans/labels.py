"""Sentiment labelling of stored rows, and evaluation of the keyword classifier."""

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from reviewlake.functions import sentiment
from reviewlake.plans.bronze import join_parent_reviews


def label_product_reviews(products: DataFrame) -> DataFrame:
    """Add the first matched `keyword`, the sentiment `category` and its source, `decided_by`."""
    rating = F.col("rating__rating")
    keyword = F.col("keyword")
    category = F.coalesce(
        sentiment.rating_sentiment(rating),
        sentiment.keyword_polarity(keyword),
        F.lit(sentiment.NEUTRAL),
    )
    decided_by = F.when(rating.isNotNull(), "rating").when(
        keyword.isNotNull(), "keyword"
    )
    return products.withColumn(
        "keyword", sentiment.first_keyword(F.col("review"))
    ).withColumns({"category": category, "decided_by": decided_by.otherwise("default")})


def label_catalog(catalog: DataFrame) -> DataFrame:
    """Add a sentiment `category` based on `average_rating`, falling back to `review_text`."""
    return catalog.withColumn(
        "category",
        sentiment.sentiment_category(F.col("average_rating"), F.col("review_text")),
    )


def compute_keyword_confusion_matrix(
    products: DataFrame, staged_reviews: DataFrame
) -> DataFrame:
    """Compute the confusion matrix of keyword labels against rating labels for each locale.

    Labels are derived before the join to avoid shuffling review text.
    """
    labelled = products.dropna(subset=["rating__rating", "review"]).select(
        "_parent_id",
        sentiment.rating_sentiment(F.col("rating__rating")).alias("rating_label"),
        sentiment.text_sentiment(F.col("review")).alias("keyword_label"),
    )
    label_counts = (
        join_parent_reviews(labelled, staged_reviews)
        .groupBy("review_locale", "rating_label", "keyword_label")
        .agg(F.count("*").alias("row_count"))
    )
    row_total = F.sum("row_count").over(
        Window.partitionBy("review_locale", "rating_label")
    )
    return label_counts.withColumn("share", F.col("row_count") / row_total)


def count_keyword_mentions(products: DataFrame) -> DataFrame:
    """Count the reviews that mention each keyword per SKU, and average their ratings."""
    mentions = products.filter("product__sku != ''").select(
        F.col("product__sku").alias("product_sku"),
        F.explode(sentiment.keywords_in(F.col("review"))).alias("keyword"),
        "rating__rating",
    )
    return mentions.groupBy("product_sku", "keyword").agg(
        sentiment.keyword_polarity(F.col("keyword")).alias("side"),
        F.count("*").alias("row_count"),
        F.avg("rating__rating").alias("avg_rating"),
    )
