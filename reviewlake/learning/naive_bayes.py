"""Naive Bayes with one aggregation scan to train and one to score. The model is a DataFrame.

Features are hashed into a fixed number of buckets, which bounds the model size regardless of the
amount of training data. Weights are integers, so scores do not depend on summation order and the
same training data always produces the same predictions.
"""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from reviewlake.storage.scratch import materialize

FEATURE_BUCKETS = 2**20
# Sentinel bucket added to every row, so its weights represent the class priors.
PRIOR_BUCKET = -1
# Pseudo-count added to each feature in proportion to the class priors, to downweight rare features.
SMOOTHING_ROWS = 10
WEIGHT_SCALE = 1_000_000


def train(
    df: DataFrame, features: Column, label: Column, num_classes: int
) -> DataFrame:
    """Fit one weight per `bucket` and class from a feature array and a zero-based label.

    Rows with a null label are ignored. The model is empty if there are no labelled rows.
    """
    hashed_df = _hash_features(
        df.withColumn("label", label).dropna(subset="label"), "label", features
    )
    counts_agg = F.array(
        *(F.count_if(F.col("label") == class_id) for class_id in range(num_classes))
    )
    counts_df = materialize(
        hashed_df.groupBy("bucket").agg(
            counts_agg.alias("counts"), F.count("*").alias("total")
        )
    )
    prior_row = counts_df.filter(F.col("bucket") == PRIOR_BUCKET).first()
    class_counts = prior_row.counts if prior_row else [0] * num_classes

    def compute_weight(class_id: int) -> Column:
        prior = (class_counts[class_id] + 1) / (sum(class_counts) + num_classes)
        smoothed_count = F.col("counts")[class_id] + SMOOTHING_ROWS * prior
        lift = smoothed_count / (F.col("total") + SMOOTHING_ROWS) / prior
        factor = F.when(F.col("bucket") == PRIOR_BUCKET, prior).otherwise(lift)
        return (F.log(factor) * WEIGHT_SCALE).cast("int").alias(f"weight_{class_id}")

    return counts_df.select("bucket", *map(compute_weight, range(num_classes)))


def compute_posterior_odds(
    model_df: DataFrame, df: DataFrame, key_col: str, features: Column
) -> DataFrame:
    """Return `key_col` and `odds`, each class's probability relative to the most likely class.

    `odds` is null if the model is empty.
    """
    # The model has at most FEATURE_BUCKETS + 1 narrow rows. Broadcasting it keeps a row's features
    # in one task, where their weights are summed before the shuffle.
    weighted_df = _hash_features(df, key_col, features).join(
        F.broadcast(model_df), "bucket", "left"
    )
    scores = F.array(*map(F.sum, model_df.drop("bucket").columns)).alias("scores")
    max_score = F.array_max("scores")
    odds = F.transform(
        "scores", lambda score: F.exp((score - max_score) / WEIGHT_SCALE)
    )
    has_scores = F.col("scores")[0].isNotNull()
    return (
        weighted_df.groupBy(key_col)
        .agg(scores)
        .select(key_col, F.when(has_scores, odds).alias("odds"))
    )


def _hash_features(df: DataFrame, passthrough_col: str, features: Column) -> DataFrame:
    """Explode the features and hash each to a `bucket`, adding one prior bucket per input row."""
    exploded_df = df.select(
        passthrough_col, F.explode(F.array_append(features, None)).alias("feature")
    )
    bucket = F.when(F.isnull("feature"), PRIOR_BUCKET)
    hash_bucket = F.pmod(F.hash("feature"), FEATURE_BUCKETS)
    return exploded_df.select(
        passthrough_col, bucket.otherwise(hash_bucket).alias("bucket")
    )
