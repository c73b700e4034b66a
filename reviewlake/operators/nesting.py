"""Flatten nested documents into parent and child tables, and fingerprint them for comparison."""

from collections.abc import Iterator, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import ArrayType, DataType, StructType, TimestampType

from reviewlake.functions.json_leaves import UNDECLARED_COLUMN

PATH_SEPARATOR = "__"


def iter_leaf_fields(schema: StructType) -> Iterator[tuple[tuple[str, ...], DataType]]:
    """Yield the path and type of every non-struct field, depth first. Arrays count as leaves."""
    for field in schema:
        if isinstance(field.dataType, StructType):
            for path, data_type in iter_leaf_fields(field.dataType):
                yield (field.name, *path), data_type
        else:
            yield (field.name,), field.dataType


def get_nested_column(*path: str) -> Column:
    """Return the nested column at `path`, quoting each part to allow special characters."""
    return F.col(".".join("`" + part.replace("`", "``") + "`" for part in path))


def list_length(array: Column) -> Column:
    """Return the array size as a bigint, or 0 for a null array."""
    return F.zeroifnull(F.array_size(array)).cast("long")


def flatten(df: DataFrame) -> DataFrame:
    """Flatten to one column per scalar field: `service.rating.min` becomes `service__rating__min`.

    Arrays other than `UNDECLARED_COLUMN` are dropped, since `unnest` turns them into child tables.
    """
    return df.select(
        *(
            get_nested_column(*path).alias(PATH_SEPARATOR.join(path))
            for path, data_type in iter_leaf_fields(df.schema)
            if not isinstance(data_type, ArrayType) or path == (UNDECLARED_COLUMN,)
        )
    )


def explode_fields(df: DataFrame, array_col: str, **fields: str) -> DataFrame:
    """Explode an array into rows with `list_idx` and the given `fields` (alias=path).

    Exploding whole elements would prevent nested column pruning, so the scan would read every
    field, including long text.
    """
    zipped = F.arrays_zip(
        *(F.col(f"{array_col}.{path}").alias(n) for n, path in fields.items())
    )
    pruned = df.withColumn(array_col, zipped)
    exploded = pruned.select("*", F.posexplode(array_col).alias("list_idx", "_element"))
    return exploded.select("*", "_element.*").drop(array_col, "_element")


def explode_child_rows(
    df: DataFrame, array: Column, keep: Sequence[str] = ()
) -> DataFrame:
    """Explode an array into child rows with `_element`, `_row_id`, `_parent_id` and `_list_idx`.

    A child's ID appends its index to the parent's `_row_id`, so it is unique and deterministic.
    """
    exploded = df.select(
        *keep,
        F.col("_row_id").alias("_parent_id"),
        F.posexplode(array).alias("_list_idx", "_element"),
    )
    row_id = F.concat_ws("/", "_parent_id", "_list_idx").alias("_row_id")
    return exploded.select(*keep, row_id, "_parent_id", "_list_idx", "_element")


def unnest(df: DataFrame, array_col: str, keep: Sequence[str] = ()) -> DataFrame:
    """Explode an array of structs into a flat child table. Null and empty arrays yield no rows."""
    children = explode_child_rows(df, F.col(array_col), keep)
    return flatten(children.select("*", "_element.*").drop("_element"))


def fingerprint(document: Column, schema: StructType) -> Column:
    """Return a SHA-256 digest that is identical for documents with equal leaf values.

    A null struct equals a struct of nulls, and a null array equals an empty one.
    """
    return F.unhex(F.sha2(F.to_json(_canonicalize(document, schema)), 256))


def _canonicalize(value: Column, schema: DataType) -> Column:
    if isinstance(schema, StructType):
        return F.struct(
            *(_canonicalize(value[f.name], f.dataType).alias(f.name) for f in schema)
        )
    if isinstance(schema, ArrayType):
        elements = F.transform(
            value, lambda element: _canonicalize(element, schema.elementType)
        )
        return F.when(F.array_size(value) > 0, elements)
    # JSON serialization would truncate timestamps to milliseconds.
    return F.unix_micros(value) if isinstance(schema, TimestampType) else value
