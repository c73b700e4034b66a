"""Rule-based sentiment: classify by rating, falling back to the first keyword in the text."""

from string import ascii_lowercase, ascii_uppercase

from pyspark.sql import Column
from pyspark.sql import functions as F

POSITIVE = "positive"
NEUTRAL = "neutral"
NEGATIVE = "negative"

# Keywords that indicate positive or negative sentiment.
POSITIVE_KEYWORDS = (
    "excellent",
    "amazing",
    "love",
    "perfect",
    "beautiful",
    "great",
    "fantastic",
)
NEGATIVE_KEYWORDS = (
    "disappointed",
    "poor",
    "terrible",
    "awful",
    "broken",
    "bad",
    "worst",
)
KEYWORDS = [*POSITIVE_KEYWORDS, *NEGATIVE_KEYWORDS]

# All Unicode whitespace. Java's \s would miss no-break spaces and separator control characters.
WHITE_SPACE = r"\p{Z}\t-\r\x1c-\x1f\x85"

# Case-insensitive, whole-word keyword match. A regex search is much faster than lowercasing and
# splitting the text, and is equivalent: besides A-Z, only the Kelvin sign lowercases to ASCII.
_KELVIN = "\N{KELVIN SIGN}"
_ANY_KEYWORD = "|".join(KEYWORDS).replace("k", f"[k{_KELVIN}]")
_KEYWORD_PATTERN = f"(?i)(?<![^{WHITE_SPACE}])(?:{_ANY_KEYWORD})(?![^{WHITE_SPACE}])"


def words(text: Column) -> Column:
    """Lowercase and split on whitespace. Leading or trailing whitespace produces empty tokens.

    Punctuation is not stripped, so "great!" does not match the keyword "great".
    """
    return F.split(F.lower(text), f"[{WHITE_SPACE}]+")


def keywords_in(text: Column) -> Column:
    """Return the distinct keywords among a text's `words`, in order of first appearance."""
    matches = F.regexp_extract_all(text, F.lit(_KEYWORD_PATTERN), 0)
    return F.array_distinct(F.transform(matches, _normalize_keyword))


def first_keyword(text: Column) -> Column:
    """Return the first keyword in a text, or null if there is none."""
    return F.nullif(_first_keyword_or_empty(text), F.lit(""))


def keyword_polarity(keyword: Column) -> Column:
    """Return 'positive' or 'negative' for a keyword, and null for anything else."""
    polarities = [
        POSITIVE if word in POSITIVE_KEYWORDS else NEGATIVE for word in KEYWORDS
    ]
    return F.try_element_at(
        F.map_from_arrays(F.lit(KEYWORDS), F.lit(polarities)), keyword
    )


def text_sentiment(text: Column) -> Column:
    """Return the first keyword's polarity, or 'neutral' if there is none. Negation is not handled."""
    return F.coalesce(keyword_polarity(_first_keyword_or_empty(text)), F.lit(NEUTRAL))


def rating_sentiment(rating: Column) -> Column:
    """Return 'positive' for 4 or more, 'neutral' for 3, null for null and otherwise 'negative'.

    3.5 is therefore negative. So is NaN, which Spark would otherwise treat as greater than 4.
    """
    return (
        F.when((rating >= 4) & ~F.isnan(rating), POSITIVE)
        .when(rating == 3, NEUTRAL)
        .when(rating.isNotNull(), NEGATIVE)
    )


def sentiment_category(rating: Column, text: Column) -> Column:
    """Return the rating's sentiment, or the text's if the rating is null. Never returns null."""
    return F.coalesce(rating_sentiment(rating), text_sentiment(text))


def overall_sentiment(positive_count: Column, negative_count: Column) -> Column:
    """Return the sentiment with more reviews, or 'neutral' on a tie."""
    return (
        F.when(positive_count > negative_count, POSITIVE)
        .when(positive_count < negative_count, NEGATIVE)
        .otherwise(NEUTRAL)
    )


def _first_keyword_or_empty(text: Column) -> Column:
    return _normalize_keyword(F.regexp_extract(text, _KEYWORD_PATTERN, 0))


def _normalize_keyword(match: Column) -> Column:
    return F.translate(match, ascii_uppercase + _KELVIN, ascii_lowercase + "k")
