"""Catalog lookups: plan SKU requests and parse the landed responses."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import ArrayType, DataType

from reviewlake.functions.json_leaves import UNDECLARED_COLUMN, undeclared_in
from reviewlake.functions.json_values import (
    get_nested_field,
    cast_to_schema,
    typed_fields,
    to_variant_schema,
)
from reviewlake.operators.joins import null_safe_join
from reviewlake.operators.ranking import get_latest_per_key
from reviewlake.schemas import ANSWER, ANY_JSON, DOUBLE, STRING, struct
from reviewlake.sources.replies import decode_replies
from reviewlake.storage.scratch import materialize

REQUEST_KEY = ("load_id", "request_merchant", "request_sku")
RESPONSE_ORDER = ("load_id", "response_id")
ANSWER_ORDER = (*RESPONSE_ORDER, "answer_idx")
# Answer fields that map to catalog columns. The catalog's `category` is derived by this pipeline.
CATALOG_ANSWER_SCHEMA = struct(
    **dict.fromkeys(ANSWER.names, ANY_JSON)
    | {"rating": struct(rating=DOUBLE), "category": STRING}
)


def extract_sku_mentions(reviews: DataFrame) -> DataFrame:
    """Return the `REQUEST_KEY` columns for every product in each review.

    Null and empty SKUs are skipped. Other SKUs are not trimmed or case-folded.
    """
    sku = F.explode("products.product.sku").alias("request_sku")
    return reviews.select("load_id", "request_merchant", sku).filter(
        "request_sku != ''"
    )


def get_requested_skus(
    reviews: DataFrame, keys: Sequence[str] = REQUEST_KEY
) -> DataFrame:
    """Return the distinct request keys in the reviews, each with its `mentions` count."""
    return (
        extract_sku_mentions(reviews).groupBy(*keys).agg(F.count("*").alias("mentions"))
    )


def since_period(period_days: Column) -> Column:
    """Format a period for the API, e.g. '30days'. Null or 0 returns null, meaning all time."""
    return F.when(period_days != 0, F.concat(period_days.cast("string"), F.lit("days")))


def plan_requests(reviews: DataFrame, loads: DataFrame) -> DataFrame:
    """Build one request per load, merchant and reviewed SKU, using the load's rating options.

    Loads missing from `loads` default to including ratings for all time.
    """
    load_options = loads.select("load_id", "include_ratings", "period_days")
    return (
        get_requested_skus(reviews)
        .join(load_options, "load_id", "left")
        .filter("include_ratings IS NOT FALSE")
        .select(*REQUEST_KEY, since_period(F.col("period_days")).alias("since_period"))
    )


def decode_responses(
    responses: DataFrame, answer_schema: DataType = ANSWER
) -> DataFrame:
    """Parse responses, adding `failure` (see `decode_replies`), `outcome` and untyped `answers`.

    `outcome` is the failure reason, 'empty' for valid JSON without answers, or 'ok'.
    """
    outcome = F.when(F.array_size("payload.products") > 0, "ok").otherwise("empty")
    return decode_replies(responses, struct(products=ArrayType(answer_schema))).select(
        *responses.columns,
        "failure",
        F.coalesce("failure", outcome).alias("outcome"),
        F.col("payload.products").alias("answers"),
    )


def clear_answered_bodies(decoded: DataFrame) -> DataFrame:
    """Set `body` to null for decoded responses that contain answers."""
    return decoded.withColumn("body", F.when(F.col("outcome") != "ok", F.col("body")))


def explode_full_answers(responses: DataFrame) -> DataFrame:
    """Explode into typed answers with `UNDECLARED_COLUMN`. Responses with none keep one row."""
    decoded = clear_answered_bodies(decode_responses(responses, ANY_JSON))
    answers = decoded.select(
        "*", F.posexplode_outer("answers").alias("answer_idx", "json")
    )
    parsed_columns = {
        "answer": F.col("json").try_cast(to_variant_schema(ANSWER)),
        UNDECLARED_COLUMN: undeclared_in("json", CATALOG_ANSWER_SCHEMA),
    }
    return _cast_answers(answers.withColumns(parsed_columns).drop("json"))


def read_answers(responses: DataFrame) -> DataFrame:
    """Return one row per answer in the landed responses, with its request columns.

    A response that landed twice produces duplicate rows; use `distinct` where that matters.
    """
    decoded = decode_responses(responses).drop(
        "http_status", "body", "failure", "outcome"
    )
    answers = decoded.select("*", F.posexplode("answers").alias("answer_idx", "answer"))
    return _cast_answers(answers)


def get_latest_ratings(responses: DataFrame) -> DataFrame:
    """Return the latest answer's `rating` for each requesting merchant and returned `sku`."""
    answers = read_answers(responses).filter("sku IS NOT NULL")
    keys = ["request_merchant", "sku"]
    return get_latest_per_key(
        answers.select(*keys, *ANSWER_ORDER, "rating"), keys, ANSWER_ORDER
    )


def match_answers_to_requests(reviews: DataFrame, responses: DataFrame) -> DataFrame:
    """Inner join deduplicated answers to the reviews' requests, adding each SKU's `mentions`."""
    answers = read_answers(responses).select(
        "response_id", "answer_idx", *REQUEST_KEY, "sku", "title", "rating"
    )
    return null_safe_join(
        answers.distinct(), get_requested_skus(reviews), REQUEST_KEY, "inner"
    )


def build_retry_queue(reviews: DataFrame, responses: DataFrame) -> DataFrame:
    """Return reviewed SKUs that were never requested ('never_asked') or whose last lookup failed.

    `failed_attempts` counts the failures since the last successful lookup. A valid response with
    no answers is not a failure, since retrying would not help.
    """
    keys = ["request_merchant", "request_sku"]
    is_failed = F.col("failure").isNotNull()
    # One row per failed response, plus one per SKU for its latest successful response.
    attempts = materialize(
        decode_responses(responses)
        .groupBy(
            *keys,
            "failure",
            F.when(is_failed, F.col("response_id")).alias("failed_response"),
        )
        .agg(F.max(F.struct(*RESPONSE_ORDER)).alias("arrival"))
    )
    successes = attempts.filter(~is_failed).select(
        *keys, F.col("arrival").alias("last_success")
    )
    is_unresolved = F.col("last_success").isNull() | (
        F.col("arrival") > F.col("last_success")
    )
    lookup_status = (
        null_safe_join(attempts, successes, keys, "left")
        .groupBy(*keys)
        .agg(
            F.max_by("failure", "arrival").alias("last_failure"),
            F.count_if(is_unresolved).alias("failed_attempts"),
        )
    )
    reason = F.when(F.isnull("failed_attempts"), "never_asked").otherwise(
        F.col("last_failure")
    )
    return (
        get_requested_skus(reviews, keys)
        .join(lookup_status, keys, "left")
        .select(
            *keys,
            "mentions",
            reason.alias("reason"),
            F.zeroifnull("failed_attempts").alias("failed_attempts"),
        )
        .filter("reason IS NOT NULL")
    )


def _cast_answers(exploded: DataFrame) -> DataFrame:
    """Expand the untyped `answer` into typed columns and drop the source `answers` array."""
    other_columns = exploded.drop("answers", "answer").columns
    rating = F.col("rating")
    normalized_rating = F.coalesce(
        cast_to_schema(rating, DOUBLE),
        cast_to_schema(get_nested_field(rating, "rating"), DOUBLE),
    )
    typed_answers = exploded.select(*other_columns, *typed_fields("answer", ANSWER))
    return typed_answers.withColumn("rating", normalized_rating)
