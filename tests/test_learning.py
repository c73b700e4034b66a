"""Tests for the trained models on held-out rows. Review texts defined here are synthetic."""

import math
from statistics import fmean

import pytest
from pyspark.sql import functions as F

from reviewlake import names
from reviewlake.functions.sentiment import text_sentiment
from reviewlake.learning import models
from reviewlake.queries import sentiment
from reviewlake.sources.folder import DataFolder
from tests.support import assert_same_rows, run_sql, get_sample_data_dir, collect_tuples

LABELS = {1: "negative", 2: "negative", 3: "neutral", 4: "positive", 5: "positive"}
VALID_RATING_FILTER = "rating__rating BETWEEN 1 AND 5"
TRAINING_FILTER = (
    f"coalesce({VALID_RATING_FILTER} AND created_at < '2024-10-01 00:00:00Z', false)"
)


def query_ratings(data_dir: str, condition: str) -> dict:
    sql = (
        f"SELECT _row_id, rating__rating FROM bronze_review_products WHERE {condition}"
    )
    return dict(collect_tuples(run_sql(sql, data_dir)))


def test_sentiment_model_outperforms_keyword_baseline_on_holdout(spark):
    data_dir = get_sample_data_dir("sf0.01")
    true_ratings = query_ratings(
        data_dir, f"NOT {TRAINING_FILTER} AND review <> '' AND {VALID_RATING_FILTER}"
    )
    model_predictions = dict(
        collect_tuples(sentiment.learn_text_sentiment(spark, data_dir))
    )
    products = DataFolder(spark, data_dir).read("bronze_review_products")
    keyword_predictions = dict(
        collect_tuples(products.select("_row_id", text_sentiment(F.col("review"))))
    )

    def compute_accuracy(predictions, label=None):
        row_ids = (
            row_id
            for row_id, rating in true_ratings.items()
            if label in (None, LABELS[rating])
        )
        return fmean(
            predictions[row_id] == LABELS[true_ratings[row_id]] for row_id in row_ids
        )

    assert len(true_ratings) >= 1500
    assert (
        compute_accuracy(model_predictions)
        >= 0.75
        > compute_accuracy(keyword_predictions)
    )
    assert (
        fmean(
            compute_accuracy(model_predictions, label) for label in set(LABELS.values())
        )
        >= 0.55
    )


def test_rating_model_outperforms_mean_baseline_on_holdout(spark):
    data_dir = get_sample_data_dir("sf0.01")
    true_ratings = query_ratings(
        data_dir, f"NOT {TRAINING_FILTER} AND {VALID_RATING_FILTER}"
    )
    training_mean = fmean(query_ratings(data_dir, TRAINING_FILTER).values())
    predictions = dict(
        collect_tuples(sentiment.predict_missing_ratings(spark, data_dir))
    )
    error = math.dist(
        [predictions[row_id] for row_id in true_ratings], true_ratings.values()
    )
    assert error <= 0.85 * math.dist(
        [training_mean] * len(true_ratings), true_ratings.values()
    )


@pytest.mark.parametrize("data_dir", ["awkward", "empty"], indirect=True)
def test_each_non_training_row_gets_one_valid_prediction(spark, data_dir):
    predicted_labels = collect_tuples(sentiment.learn_text_sentiment(spark, data_dir))
    rows_with_text = query_ratings(data_dir, f"NOT {TRAINING_FILTER} AND review <> ''")
    assert sorted(row_id for row_id, _ in predicted_labels) == sorted(rows_with_text)
    assert all(label in LABELS.values() for _, label in predicted_labels)

    predicted_ratings = collect_tuples(
        sentiment.predict_missing_ratings(spark, data_dir)
    )
    assert sorted(row_id for row_id, _ in predicted_ratings) == sorted(
        query_ratings(data_dir, f"NOT {TRAINING_FILTER}")
    )
    assert all(1 <= rating <= 5 for _, rating in predicted_ratings)


def test_predictions_are_independent_of_target_column_and_partitioning(
    spark, warehouse
):
    source = DataFolder(spark, get_sample_data_dir("sf0.001"))
    products = source.read("bronze_review_products")
    reviews = source.read("bronze_reviews")
    model = warehouse.save(names.RATING_MODEL, models.train_rating(products, reviews))
    retrained_model = models.train_rating(products.repartition(5), reviews)
    masked_products = products.repartition(3).withColumn("rating__rating", F.lit(1))
    assert sorted(
        collect_tuples(models.predict_rating(model, products, reviews))
    ) == sorted(
        collect_tuples(models.predict_rating(retrained_model, masked_products, reviews))
    )


def test_saved_model_classifies_new_batch_and_handles_negation(warehouse, inputs):
    def add_examples(*examples):
        rows = (
            {"_row_id": text, "review": text, "rating__rating": rating}
            for text, rating in examples
        )
        return inputs.add("bronze_review_products", *rows)

    train_df = add_examples(
        *[("très bon", 5), ("pas bon", 1), ("pas mal", 4), ("très mal", 2)] * 20
    )
    warehouse.save(names.SENTIMENT_MODEL, models.train_sentiment(train_df))
    test_df = add_examples(("PAS BON!", None), ("Pas mal…", None))
    assert_same_rows(
        models.predict_sentiment(warehouse.read(names.SENTIMENT_MODEL), test_df),
        [("PAS BON!", "negative"), ("Pas mal…", "positive")],
    )


def test_predictions_default_to_neutral_without_training_data(spark, inputs):
    inputs.add(
        "bronze_review_products",
        {"_row_id": "r", "review": "great", "rating__rating": 5},
    )
    inputs.add("bronze_reviews")
    assert collect_tuples(sentiment.learn_text_sentiment(spark, inputs.location)) == [
        ("r", "neutral")
    ]
    assert collect_tuples(
        sentiment.predict_missing_ratings(spark, inputs.location)
    ) == [("r", 3.0)]
