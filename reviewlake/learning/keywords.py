"""Find candidate sentiment keywords from rated reviews."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from reviewlake.functions.ratings import is_negative, is_off_scale, is_positive
from reviewlake.functions.sentiment import NEGATIVE, POSITIVE, words
from reviewlake.operators.joins import union_all
from reviewlake.operators.ranking import top_n
from reviewlake.storage.scratch import materialize


def find_keyword_candidates(
    products_df: DataFrame, top_k: int = 50, min_doc_freq: int = 20
) -> DataFrame:
    """Return the `top_k` words per polarity among those in at least `min_doc_freq` reviews.

    Tokenization matches the keyword rule, and each word counts once per review. `weight` is the
    smoothed log-likelihood ratio of the word in 4-5 star reviews versus 1-2 star reviews.
    """
    rating = F.col("rating__rating")
    non_neutral_df = products_df.filter(
        F.isnotnull("review") & ~is_off_scale(rating) & (rating != 3)
    )
    # Add an empty token to every review, so its row provides the totals without a second scan.
    distinct_words = F.array_union(words(F.col("review")), F.lit([""]))
    counts_df = materialize(
        non_neutral_df.select(F.explode(distinct_words).alias("word"), rating)
        .groupBy("word")
        .agg(
            F.count_if(is_positive(rating)).alias("positive_rows"),
            F.count_if(is_negative(rating)).alias("negative_rows"),
        )
        .filter(F.col("positive_rows") + F.col("negative_rows") >= min_doc_freq)
    )
    _, positive_total, negative_total = counts_df.filter("word = ''").first() or (
        "",
        0,
        0,
    )
    ratio = (F.col("positive_rows") + 1) / (F.col("negative_rows") + 1)
    weight = F.log(ratio * (negative_total + 2) / (positive_total + 2))
    weighted_df = counts_df.filter("word != ''").withColumn("weight", weight)
    return union_all(
        top_n(weighted_df, [order, F.asc("word")], top_k).select(
            F.lit(polarity).alias("side"), "*"
        )
        for polarity, order in ((POSITIVE, ratio.desc()), (NEGATIVE, ratio.asc()))
    )
