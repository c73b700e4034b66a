"""Tests for column expressions, using hand-computed expected values."""

import sys
from datetime import UTC, date, datetime, timedelta
from random import Random

import pytest
from pyspark.sql import functions as F

from reviewlake.functions import calendar, json_values, ratings, sentiment
from reviewlake.schemas import DOUBLE, LONG, STRING, TIMESTAMP
from tests.rows import create_df
from tests.support import collect_tuples


def assert_expression_results(spark, value_type: str, expression, cases: dict) -> None:
    input_df = create_df(spark, f"value {value_type}", [(value,) for value in cases])
    results = [
        result
        for (result,) in collect_tuples(input_df.select(expression(F.col("value"))))
    ]
    assert dict(zip(cases, results)) == cases


def test_sentiment_category_prefers_rating_over_text(spark):
    cases = dict.fromkeys([4.0, 4.5, 5.0, 6.0], "positive") | {3.0: "neutral"}
    cases |= dict.fromkeys([0.0, 1.0, 2.9, 3.5, 3.9, float("nan")], "negative")
    assert_expression_results(
        spark,
        "double",
        lambda rating: sentiment.sentiment_category(rating, F.lit("great")),
        cases,
    )


def test_sentiment_category_uses_first_whole_keyword_when_rating_is_null(spark):
    # The review texts are synthetic.
    cases = {
        "Excellent quality": "positive",
        "arrived broken but I love it": "negative",
        "love it despite poor packaging": "positive",
        "great!": "neutral",
        "not great": "positive",
        "BAD\tfit": "negative",
        "so\u200bbad": "neutral",
        "fine " * 20_000 + "awful": "negative",
        "": "neutral",
        None: "neutral",
    }
    null_rating = F.lit(None).cast("double")
    assert_expression_results(
        spark,
        "string",
        lambda text: sentiment.sentiment_category(null_rating, text),
        cases,
    )


def test_words_splits_on_all_unicode_whitespace(spark):
    spaces = [chr(code) for code in range(sys.maxunicode + 1) if chr(code).isspace()]
    assert_expression_results(
        spark, "string", sentiment.words, {f"A{space}b": ["a", "b"] for space in spaces}
    )


def test_keyword_search_matches_python_lower_and_split(spark):
    rng = Random(1)
    fragments = [
        "great",
        "GrEaT",
        "bad",
        "bro\N{KELVIN SIGN}en",
        "wor\u017ft",
        "AMAZ\u0130NG",
    ]
    fragments += [
        "x",
        "!",
        " ",
        " ",
        " ",
        "\n",
        "\u00a0",
        "\x1f",
        "\u200b",
        "\U0001f381",
    ]
    texts = ["".join(rng.choices(fragments, k=8)) for _ in range(2_000)]
    cases = {
        text: [
            word
            for word in dict.fromkeys(text.lower().split())
            if word in sentiment.KEYWORDS
        ]
        for text in texts
    }
    assert_expression_results(spark, "string", sentiment.keywords_in, cases)
    first_keywords = {
        text: keywords[0] if keywords else None for text, keywords in cases.items()
    }
    assert_expression_results(spark, "string", sentiment.first_keyword, first_keywords)


def test_to_hundredths_rounds_exact_binary_value(spark):
    cases = {1.025: 1.02, 0.125: 0.13, -0.125: -0.13, 10 / 3: 3.33, None: None}
    assert_expression_results(spark, "double", ratings.to_hundredths, cases)


def test_day_and_month_truncation_uses_utc(spark):
    month_start = datetime(2024, 3, 1, tzinfo=UTC)
    month_end = datetime(1969, 12, 31, 23, 59, 59, 9, UTC)
    assert_expression_results(
        spark,
        "timestamp",
        calendar.utc_day,
        {month_start: month_start.date(), month_end: month_end.date()},
    )
    assert_expression_results(
        spark,
        "timestamp",
        calendar.utc_month,
        {month_start: month_start.date(), month_end: date(1969, 12, 1)},
    )


@pytest.mark.parametrize(
    ("data_type", "fitting", "misfits"),
    [
        (
            LONG,
            {"4": 4, str(-(2**63)): -(2**63)},
            ["4.0", "4.5", "4e0", '"3"', "true", str(2**63)],
        ),
        (
            DOUBLE,
            {"4": 4.0, "4.6": 4.6, "1e2": 100.0},
            ['"4.5"', '"NaN"', "true", "[4.5]"],
        ),
        (
            STRING,
            {'"a\\u00e9\\n"': "aé\n", '""': "", '"7"': "7"},
            ["7", "true", "{}", '["a"]'],
        ),
        (
            TIMESTAMP,
            {
                '"2024-03-01T10:00:00Z"': datetime(2024, 3, 1, 10, tzinfo=UTC),
                '"2024-03-01T10:00:00.25-05:30"': datetime(
                    2024, 3, 1, 15, 30, 0, 250_000, UTC
                ),
            },
            [
                '"n/a"',
                '"2024-03-01"',
                '"2024-03-01T10:00:00"',
                '"2024-02-30T10:00:00Z"',
                "17000",
            ],
        ),
    ],
    ids=["bigint", "double", "string", "timestamp"],
)
def test_json_values_are_never_coerced(spark, data_type, fitting, misfits):
    cases = fitting | dict.fromkeys([*misfits, "null", None])
    assert_expression_results(
        spark,
        "string",
        lambda text: json_values.cast_to_schema(F.parse_json(text), data_type),
        cases,
    )


def test_parses_iso_ordinal_and_week_dates(spark):
    year_starts = [datetime(year, 1, 1, 10, tzinfo=UTC) for year in range(2019, 2028)]
    days = [
        start + timedelta(days=offset)
        for start in year_starts
        for offset in range(-7, 65)
    ]
    formats = ("%Y-%jT%H:%MZ", "%Y%jT%H%M%S+00", "%G-W%V-%uT%H:%M:%S.0Z", "%GW%V%uT%HZ")
    cases = {day.strftime(fmt): day for day in days for fmt in formats}
    invalid_dates = (
        "2023-366",
        "2024-000",
        "2024-367",
        "2024-W00-7",
        "2024-W53-1",
        "2024-W10-8",
    )
    cases |= dict.fromkeys(
        [*(f"{day}T10:00Z" for day in invalid_dates), "2024-061", "2024-061T10"]
    )
    assert_expression_results(spark, "string", json_values.instant, cases)


def test_json_kind_returns_type_name(spark):
    cases = {
        '"1"': "string",
        "1": "number",
        "1.5": "number",
        "1e3": "number",
        "false": "boolean",
    }
    cases |= {"[]": "array", "{}": "object", "null": None, None: None}
    assert_expression_results(
        spark, "string", lambda text: json_values.json_kind(F.parse_json(text)), cases
    )
