"""Schema inference for JSON, based on all values rather than a sample."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from reviewlake.functions.json_leaves import extract_leaves
from reviewlake.functions.json_values import infer_narrowest_type


def profile_json(df: DataFrame, column: str, by: Sequence[str] = ()) -> DataFrame:
    """Profile a variant column, returning a `value_count` per `by`, `path` and `value_type`.

    `path` lists the keys from the document root, with a null for each array level.
    `value_type` is the narrowest SQL type of the value; null for JSON nulls and empty containers.
    Requires a single scan and shuffles only the counts.
    """
    leaves = df.select(*by, F.inline(extract_leaves(F.col(column))))
    value_type = infer_narrowest_type(F.col("value")).alias("value_type")
    return leaves.groupBy(*by, "path", value_type).agg(
        F.count("*").alias("value_count")
    )


def common_type(value_type: Column) -> Column:
    """Aggregate to the narrowest common type: boolean, bigint, double, timestamp or string."""
    return (
        F.when(F.every(value_type == "boolean"), "boolean")
        .when(F.every(value_type == "bigint"), "bigint")
        .when(F.every(value_type.isin("bigint", "double")), "double")
        .when(F.every(value_type == "timestamp"), "timestamp")
        .otherwise("string")
    )
