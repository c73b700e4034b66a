"""Sentiment and rating models for product rows. Training returns a DataFrame that can be saved."""

from datetime import date

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from reviewlake.functions.calendar import utc_midnight
from reviewlake.functions.ratings import STARS
from reviewlake.functions.sentiment import NEGATIVE, NEUTRAL, POSITIVE, rating_sentiment
from reviewlake.learning import naive_bayes
from reviewlake.plans.bronze import left_join_parent_reviews

SENTIMENTS = [NEGATIVE, NEUTRAL, POSITIVE]
MIDDLE_RATING = 3.0

# Matches Unicode letter sequences and single emoji. Unlike the keyword rule, this drops punctuation.
TOKEN_PATTERN = r"[\p{L}\p{M}]+|\p{So}"


def split_by_cutoff_date(
    products_df: DataFrame, cutoff: date
) -> tuple[DataFrame, DataFrame]:
    """Split into training rows (rated 1 to 5, created before `cutoff` in UTC) and all other rows."""
    is_training = _valid_star_rating().isNotNull() & (
        F.col("created_at") < utc_midnight(cutoff)
    )
    return products_df.filter(is_training), products_df.filter(
        ~is_training.eqNullSafe(True)
    )


def train_sentiment(products_df: DataFrame) -> DataFrame:
    """Train a sentiment classifier on review unigrams and bigrams, with labels from the ratings."""
    label = (
        F.array_position(F.lit(SENTIMENTS), rating_sentiment(_valid_star_rating())) - 1
    )
    return naive_bayes.train(
        _tokenize(products_df), _unigrams_and_bigrams(), label, len(SENTIMENTS)
    )


def predict_sentiment(model_df: DataFrame, products_df: DataFrame) -> DataFrame:
    """Return `_row_id` and `predicted_sentiment`, which is 'neutral' if the model is empty."""
    scored_df = naive_bayes.compute_posterior_odds(
        model_df, _tokenize(products_df), "_row_id", _unigrams_and_bigrams()
    )
    prediction = F.get(F.lit(SENTIMENTS), F.array_position("odds", 1.0).cast("int") - 1)
    return scored_df.select(
        "_row_id", F.coalesce(prediction, F.lit(NEUTRAL)).alias("predicted_sentiment")
    )


def train_rating(products_df: DataFrame, reviews_df: DataFrame) -> DataFrame:
    """Train a star rating model on review tokens, the SKU and the parent review's service rating."""
    label = _valid_star_rating() - STARS[0]
    return naive_bayes.train(
        _prepare_rating_inputs(products_df, reviews_df),
        _rating_features(),
        label,
        len(STARS),
    )


def predict_rating(
    model_df: DataFrame, products_df: DataFrame, reviews_df: DataFrame
) -> DataFrame:
    """Return `_row_id` and `predicted_rating`: the expected rating, or 3 if the model is empty."""
    input_df = _prepare_rating_inputs(products_df, reviews_df)
    scored_df = naive_bayes.compute_posterior_odds(
        model_df, input_df, "_row_id", _rating_features()
    )
    odds = [F.col("odds")[class_id] for class_id in range(len(STARS))]
    expected_rating = sum(stars * weight for stars, weight in zip(STARS, odds)) / sum(
        odds
    )
    rating = F.least(
        F.coalesce(expected_rating, F.lit(MIDDLE_RATING)), F.lit(float(STARS[-1]))
    )
    return scored_df.select("_row_id", rating.alias("predicted_rating"))


def _valid_star_rating() -> Column:
    rating = F.col("rating__rating")
    return F.when(rating.isin(*STARS), rating)


def _tokenize(products_df: DataFrame) -> DataFrame:
    text = F.lower(F.coalesce("review", F.lit("")))
    return products_df.withColumn(
        "tokens", F.regexp_extract_all(text, F.lit(TOKEN_PATTERN), 0)
    )


def _unigrams_and_bigrams() -> Column:
    """Build unigram and bigram features from `tokens`. Bigrams capture negation."""
    bigram_count = F.greatest(F.size("tokens") - 1, F.lit(0))
    left_tokens, right_tokens = (
        F.slice("tokens", start, bigram_count) for start in (1, 2)
    )
    return F.arrays_zip(F.concat(right_tokens, "tokens"), left_tokens)


def _prepare_rating_inputs(products_df: DataFrame, reviews_df: DataFrame) -> DataFrame:
    service_ratings_df = reviews_df.select(
        "_row_id", "service__rating__rating", "service__rating__max"
    )
    return _tokenize(left_join_parent_reviews(products_df, service_ratings_df))


def _rating_features() -> Column:
    max_rating = F.coalesce("service__rating__max", F.lit(STARS[-1]))
    service_feature = F.concat_ws(
        ":", F.lit("service"), max_rating, "service__rating__rating"
    )
    sku_feature = F.concat_ws("", F.lit("sku:"), "product__sku")
    return F.array_union("tokens", F.array(service_feature, sku_feature))
