"""Decoding of landed HTTP responses, shared by review pages and catalog lookups."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from reviewlake.functions.json_values import MAX_DEPTH, to_variant_schema

FIRST_ERROR_STATUS = 400
DUPLICATE_KEYS_SETTING = "spark.sql.variant.allowDuplicateKeys"
# Strict JSON parsing, without the fast parser's limits on strings, numbers and nesting.
OVERSIZED_JSON_OPTIONS = {
    "allowSingleQuotes": "false",
    "allowNonNumericNumbers": "false",
    "maxStringLen": str(2**31 - 1),
    "maxNumLen": str(2**31 - 1),
    "maxNestingDepth": str(MAX_DEPTH),
}


def decode_replies(responses: DataFrame, body_schema: StructType) -> DataFrame:
    """Parse each `body` once, adding `failure` and `payload`. Bad responses never fail the job.

    `failure` is 'transport_error' if `http_status` is null, 'http_error' if it is 400 or above,
    'bad_json' unless the entire body is valid JSON, and otherwise null. `payload` is the body cast
    to `to_variant_schema(body_schema)`; it is null on failure and for non-object JSON.

    Configures the session so that variant parsing keeps the last value of a duplicate key. Valid
    JSON is rejected only if it exceeds the variant limits: 128 MiB, `MAX_DEPTH` nesting levels, or
    50,000 characters in a key.
    """
    responses.sparkSession.conf.set(DUPLICATE_KEYS_SETTING, True)
    status = F.col("http_status")
    # Spark's parser ignores trailing text after the first value. To detect it, wrap the body as
    # [<body>, <hash>]: the hash is the second element only if the body is exactly one value.
    body_hash = F.xxhash64("body")
    wrapped_array = F.concat(
        F.lit("["), F.col("body"), F.lit(","), body_hash.cast("string"), F.lit("]")
    )
    wrapped_object = F.concat(F.lit('{"sealed":'), wrapped_array, F.lit("}"))
    fallback = F.from_json(wrapped_object, "sealed variant", OVERSIZED_JSON_OPTIONS)[
        "sealed"
    ]
    parsed = F.when(
        status < FIRST_ERROR_STATUS,
        F.coalesce(F.try_parse_json(wrapped_array), fallback),
    )
    is_valid_json = F.try_variant_get("_json", "$[1]", "bigint").eqNullSafe(body_hash)
    validated = responses.withColumn("_json", parsed).withColumn(
        "_whole", is_valid_json
    )
    failure = (
        F.when(status.isNull(), "transport_error")
        .when(status >= FIRST_ERROR_STATUS, "http_error")
        .when(~F.col("_whole"), "bad_json")
    )
    payload = F.try_variant_get(
        "_json", "$[0]", to_variant_schema(body_schema).simpleString()
    )
    decoded = F.struct(
        failure.alias("failure"), F.when(F.col("_whole"), payload).alias("payload")
    )
    # The generator stops the optimizer from inlining the result into downstream filters, each of
    # which would parse the body again.
    return validated.select(*responses.columns, F.inline(F.array(decoded)))
