"""Strict type casting for JSON values.

Spark's JSON readers coerce types: a number becomes a string, 4.5 is truncated to 4, "3" becomes 3.
Here a value that does not match its declared type becomes null, without affecting other fields.
Parsing has two steps. A variant is first cast to `to_variant_schema(schema)`, which extracts all
declared fields in one pass. `cast_to_schema` then casts the leaves, so the optimizer can prune
those that are never selected.
"""

from functools import cache

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.types import (
    ArrayType,
    DataType,
    DoubleType,
    StringType,
    StructField,
    StructType,
    TimestampType,
    VariantType,
)

# ISO 8601 timestamp with Z or an offset. Invalid dates are rejected by the subsequent cast.
ISO_INSTANT = r"^\d{4}-\d\d-\d\dT\d\d:\d\d:\d\d(?:\.\d+)?(?:Z|[+-]\d\d(?::?\d\d)?)\z"
# Also accepts the basic format, omitted seconds or minutes, and a decimal comma.
ANY_ISO_INSTANT = (
    r"^(\d{4})-?(\d\d)-?(\d\d)T(\d\d)(?::?(\d\d)(?::?(\d\d)(?:[.,](\d+))?)?)?"
    r"(Z|[+-]\d\d(?::?\d\d)?)\z"
)
# Ordinal date (year, day of year) or week date (year, week, weekday) followed by a time.
ORDINAL_OR_WEEK_DATE = r"^(\d{4})-?(?:(\d{3})|W(\d\d)-?([1-7]))(?=T)"

# Spark builds and reads variants recursively, so deeper JSON could overflow a task's stack.
MAX_DEPTH = 1_100

# Spark reports the types of JSON numbers as BIGINT, DOUBLE and DECIMAL(p,s).
NUMBER_TYPE_PREFIXES = ("BIG", "DOU", "DEC")


def to_variant_schema(schema: DataType) -> DataType:
    """Return `schema` with every leaf type replaced by `VariantType`."""
    if isinstance(schema, StructType):
        return StructType(
            [
                StructField(field.name, to_variant_schema(field.dataType))
                for field in schema
            ]
        )
    if isinstance(schema, ArrayType):
        return ArrayType(to_variant_schema(schema.elementType))
    return VariantType()


def cast_to_schema(value: Column, schema: DataType) -> Column:
    """Cast a `to_variant_schema(schema)` value to `schema`. Leaves of the wrong type become null."""
    if isinstance(schema, StructType):
        return F.struct(*_cast_struct_fields(value, schema))
    if isinstance(schema, ArrayType):
        return F.transform(
            value, lambda element: cast_to_schema(element, schema.elementType)
        )
    if isinstance(schema, VariantType):
        return value
    if isinstance(schema, TimestampType):
        return instant(value.try_cast("string"))
    if isinstance(schema, StringType):
        # Any variant can be cast to string, but only strings can be cast to binary.
        return value.try_cast("binary").cast("string")
    type_name = schema.simpleString()
    allowed_prefixes = (
        NUMBER_TYPE_PREFIXES
        if isinstance(schema, DoubleType)
        else [type_name[:3].upper()]
    )
    cast_value = value.try_cast(type_name)
    return F.when(
        cast_value.isNotNull() & _type_prefix(value).isin(*allowed_prefixes), cast_value
    )


@cache
def typed_fields(column: str, schema: StructType) -> tuple[Column, ...]:
    """Cast a struct's variant fields to typed columns, caching the expressions across batches."""
    return tuple(_cast_struct_fields(F.col(column), schema))


def instant(text: Column) -> Column:
    """Parse an ISO 8601 timestamp and apply its offset. Return null for any other string."""
    lenient_match = F.regexp_extract(_normalize_iso_date(text), ANY_ISO_INSTANT, 0)
    extended = F.regexp_replace(
        lenient_match, ANY_ISO_INSTANT, r"$1-$2-$3T$4:$5:$6.$7\0$8"
    )
    padded = F.regexp_replace(extended, ":(?=[:.])", ":00")
    strict_match = F.regexp_extract(text, ISO_INSTANT, 0)
    return F.coalesce(strict_match.try_cast("timestamp"), padded.try_cast("timestamp"))


def get_nested_field(value: Column, *keys: str) -> Column:
    """Return the variant at a nested key path, or null if missing. Keys may contain any character."""
    if all(key.isidentifier() for key in keys):
        return F.try_variant_get(value, ".".join(("$", *keys)), "variant")
    # JSON paths cannot express every key. Struct fields can, at the cost of one copy per level.
    for key in keys:
        value = value.try_cast(StructType([StructField(key, VariantType())])).getField(
            key
        )
    return value


def is_object(value: Column) -> Column:
    """Check whether a variant is a JSON object."""
    return value.try_cast("struct<>").isNotNull()


def is_array(value: Column) -> Column:
    """Check whether a variant is a JSON array."""
    return value.try_cast("array<struct<>>").isNotNull()


def json_kind(value: Column) -> Column:
    """Return 'string', 'number', 'boolean', 'array' or 'object'; null if missing or JSON null."""
    return (
        F.when(is_object(value), "object")
        .when(is_array(value), "array")
        .otherwise(F.try_element_at(_scalar_kind_map(), _type_prefix(value)))
    )


def infer_narrowest_type(value: Column) -> Column:
    """Infer the narrowest SQL type for a scalar. Return null for nulls and empty containers."""
    prefix = _type_prefix(value)
    is_timestamp = cast_to_schema(value, TimestampType()).isNotNull()
    return (
        F.when(prefix == "STR", F.when(is_timestamp, "timestamp").otherwise("string"))
        .when(prefix == "BIG", "bigint")
        .when(prefix.isin(*NUMBER_TYPE_PREFIXES), "double")
        .when(prefix == "BOO", "boolean")
    )


def _cast_struct_fields(value: Column, schema: StructType) -> list[Column]:
    return [
        cast_to_schema(value[field.name], field.dataType).alias(field.name)
        for field in schema
    ]


def _normalize_iso_date(text: Column) -> Column:
    """Rewrite a leading ordinal or week date as YYYY-MM-DD. Return null if the date is invalid."""
    year, ordinal, week, weekday = (
        F.regexp_extract(text, ORDINAL_OR_WEEK_DATE, group).try_cast("int")
        for group in range(1, 5)
    )
    # ISO week 1 contains 4 January, and each week belongs to the year of its Thursday.
    january_4 = F.make_date(year, F.lit(1), F.lit(4))
    anchor_date = F.date_add(
        january_4, F.coalesce(ordinal, 7 * week - F.weekday(january_4)) - 4
    )
    calendar_date = F.when(
        F.year(anchor_date) == year, F.date_add(anchor_date, F.zeroifnull(weekday - 4))
    )
    normalized = F.regexp_replace(
        text, F.lit(ORDINAL_OR_WEEK_DATE), calendar_date.cast("string")
    )
    return F.when(text.rlike(ORDINAL_OR_WEEK_DATE), normalized).otherwise(text)


def _scalar_kind_map() -> Column:
    kinds = {"STR": "string", "BOO": "boolean"} | dict.fromkeys(
        NUMBER_TYPE_PREFIXES, "number"
    )
    return F.map_from_arrays(F.lit(list(kinds)), F.lit(list(kinds.values())))


def _type_prefix(value: Column) -> Column:
    """Return a scalar's type name prefix. A deeply nested container would overflow the stack."""
    return F.substring(F.schema_of_variant(value), 1, 3)
