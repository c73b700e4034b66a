"""Helpers for building document keys and adding result columns while preserving input columns."""

from collections.abc import Callable
from uuid import uuid4

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from reviewlake.llm.cluster import broadcast_if_small, settle
from reviewlake.storage.files import glob_escaped


def read_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Read the Parquet file or directory `<name>.parquet` from `data_dir`."""
    return spark.read.parquet(f"{glob_escaped(data_dir)}/{name}.parquet")


def text_or_empty() -> Column:
    """Return the `text` column with nulls replaced by empty strings."""
    return F.coalesce(F.col("text").cast("string"), F.lit(""))


def text_bytes() -> Column:
    """Return the full text as UTF-8 bytes."""
    return text_or_empty().cast("binary")


def document_key() -> Column:
    """Return a non-null, sortable document key that tolerates null or duplicate IDs."""
    return F.struct(F.col("doc_id"), F.xxhash64(text_or_empty()).alias("text_hash"))


def temp_column_name() -> str:
    """Generate a temporary column name that will not collide with the caller's columns."""
    return f"_{uuid4().hex}"


def let(value: Column, body: Callable[[Column], Column]) -> Column:
    """Return `body(value)`, evaluating `value` only once per row.

    The optimizer may otherwise inline a column into a higher-order function's lambda, where it
    would be re-evaluated for every array element.
    """
    return F.transform(F.array(value), lambda bound: body(bound))[0]


def index_range(count: Column) -> Column:
    """Return the array [0, 1, ..., count - 1], or an empty array if `count` is not positive."""
    return F.when(count > 0, F.sequence(F.lit(0), count - 1)).otherwise(F.array())


def with_struct_fields(docs: DataFrame, struct_col: Column) -> DataFrame:
    """Add each struct field as a column. Downstream filters do not re-evaluate the struct."""
    temp_col = temp_column_name()
    df = docs.withColumn(temp_col, F.explode(F.array(struct_col)))
    fields = df.schema[temp_col].dataType.fieldNames()
    return df.withColumns({field: F.col(temp_col)[field] for field in fields}).drop(
        temp_col
    )


def join_document_results(
    docs: DataFrame, results_df: DataFrame, build_output: Callable[[Column], Column]
) -> DataFrame:
    """Left-join results to documents and add the fields of `build_output(result)` as columns.

    `results_df` must have at most one row per `doc`, a `document_key`. `result` is a struct of that
    row's other columns, or null for unmatched documents. Document text is shuffled only if the
    results are too large to broadcast.
    """
    key_col = temp_column_name()
    result_col = temp_column_name()
    value_cols = (name for name in results_df.columns if name != "doc")
    packed_df = results_df.select(
        F.col("doc").alias(key_col), F.struct(*value_cols).alias(result_col)
    )
    joined_df = docs.join(
        broadcast_if_small(settle(packed_df)), document_key() == F.col(key_col), "left"
    )
    return with_struct_fields(joined_df, build_output(F.col(result_col))).drop(
        key_col, result_col
    )
