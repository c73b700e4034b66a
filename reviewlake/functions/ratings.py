"""The five-star scale and conventions shared by all rating metrics."""

from pyspark.sql import Column
from pyspark.sql import functions as F

STARS = (1, 2, 3, 4, 5)


def is_positive(rating: Column) -> Column:
    """Check whether a rating is at least 4, including out-of-range ratings."""
    return rating >= 4


def is_negative(rating: Column) -> Column:
    """Check whether a rating is at most 2, including out-of-range ratings."""
    return rating <= 2


def is_off_scale(rating: Column) -> Column:
    """Check whether a rating is below 1, above 5 or NaN. Return null for a null rating."""
    return ~rating.between(STARS[0], STARS[-1])


def sentiment_count_aggs(rating: Column) -> list[Column]:
    """Build the `positive_reviews` and `negative_reviews` counts. Both exclude 3 and null."""
    return [
        F.count_if(is_positive(rating)).alias("positive_reviews"),
        F.count_if(is_negative(rating)).alias("negative_reviews"),
    ]


def to_hundredths(value: Column) -> Column:
    """Round to two decimal places, half away from zero, using double arithmetic.

    `F.round(value, 2)` uses the decimal representation instead: it rounds 1.025 to 1.03, although
    the double is slightly below 1.025 and engines that use binary floating point return 1.02.
    """
    return F.round(value * 100) / 100
