"""Flatten JSON documents of any width or depth into leaf values and their paths.

This long format needs no schema, so tables can use it to preserve all undeclared fields.
"""

from collections.abc import Callable, Iterator, Sequence
from functools import cache

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.types import ArrayType, DataType, StructType

from reviewlake.functions.json_values import (
    MAX_DEPTH,
    instant,
    is_array,
    is_object,
    json_kind,
)

# Key path from the document root, where None marks an array element.
Path = tuple[str | None, ...]

# Column that stores each row's undeclared values.
UNDECLARED_COLUMN = "_undeclared"

_NODE_ARRAY_SCHEMA = (
    "array<struct<path: array<string>, positions: array<int>, value: variant>>"
)
_JSON_KINDS = {"bigint": "number", "double": "number", "timestamp": "string"}
_KEY_SEPARATOR = "\x00"


def extract_leaves(document: Column) -> Column:
    """Extract the leaves of a variant: scalars, nulls and empty containers.

    Each leaf has a `path`, `positions` (the array indices along that path) and a `value`.
    """
    return _collect_leaves(
        F.array(_build_node(F.array(), F.array(), document)), F.isnotnull
    )


def extract_undeclared_leaves(
    document: Column, schema: StructType, with_lists: bool = False
) -> Column:
    """Extract leaves whose paths are not in `schema`, with their `kind` and `value` as strings.

    Declared arrays are skipped unless `with_lists` is set, as their elements become separate rows.
    """
    declared_paths = [
        _KEY_SEPARATOR.join(keys) for keys in _iter_key_paths(schema, ("$",))
    ]

    def is_undeclared(path: Column) -> Column:
        return ~F.concat_ws(_KEY_SEPARATOR, F.lit("$"), path).isin(declared_paths)

    def serialize_leaf(leaf: Column) -> Column:
        kind = json_kind(leaf["value"])
        text = leaf["value"].try_cast("string")
        location_cols = leaf["path"].alias("path"), leaf["positions"].alias("positions")
        return F.struct(*location_cols, kind.alias("kind"), text.alias("value"))

    mismatches = _find_schema_mismatches(document, schema, [], with_lists)
    return F.transform(_collect_leaves(mismatches, is_undeclared), serialize_leaf)


@cache
def undeclared_in(column: str, schema: StructType, with_lists: bool = False) -> Column:
    """Apply `extract_undeclared_leaves` to a variant column, caching the expression across batches."""
    return extract_undeclared_leaves(F.col(column), schema, with_lists)


def get_undeclared_value(path: Sequence[str], data_type: DataType) -> Column:
    """Return the undeclared value at `path`, or null if it is missing or has the wrong type."""
    type_name = data_type.simpleString()
    kind = _JSON_KINDS.get(type_name, type_name)
    matches = F.filter(
        UNDECLARED_COLUMN,
        lambda v: (v["path"] == F.lit(list(path))) & (v["kind"] == kind),
    )
    text = F.get(matches, 0)["value"]
    return instant(text) if type_name == "timestamp" else text.try_cast(data_type)


def count_undeclared_elements(array_path: Path) -> Column:
    """Count the elements across a row's undeclared arrays at `array_path`."""
    prefix = F.lit(list(array_path))
    depth = array_path.count(None)
    leaves = F.filter(
        UNDECLARED_COLUMN,
        lambda leaf: F.slice(leaf["path"], 1, len(array_path)) == prefix,
    )
    element_keys = F.transform(
        leaves, lambda leaf: F.slice(leaf["positions"], 1, depth).cast("string")
    )
    return F.zeroifnull(F.array_size(F.array_distinct(element_keys))).cast("long")


def _find_schema_mismatches(
    value: Column, schema: StructType, keys: list[str], with_lists: bool
) -> Column:
    """Find object members that are not in `schema` or do not match their declared structure.

    This pre-filter avoids a full traversal of declared values, which make up most of the data.
    """
    struct_fields = [
        field for field in schema if isinstance(field.dataType, StructType)
    ]
    skipped_arrays = [
        f.name for f in schema if isinstance(f.dataType, ArrayType) and not with_lists
    ]
    path = F.lit(keys).cast("array<string>")

    def is_mismatch(entry: Column) -> Column:
        key, child = entry["key"], entry["value"]
        needs_traversal = is_object(child) | (
            ~key.isin(skipped_arrays) & is_array(child)
        )
        return ~key.isin(schema.names) | (
            ~key.isin([f.name for f in struct_fields]) & needs_traversal
        )

    def find_member_mismatches(members: Column) -> Column:
        direct = _build_member_nodes(
            path, F.array(), F.filter(F.map_entries(members), is_mismatch)
        )
        nested = (
            _find_schema_mismatches(members[f.name], f.dataType, [*keys, f.name], True)
            for f in struct_fields
        )
        return F.concat(direct.cast(_NODE_ARRAY_SCHEMA), *nested)

    object_mismatches = F.transform(
        F.array(value.try_cast("map<string, variant>")), find_member_mismatches
    )[0]
    array_mismatch = F.when(
        is_array(value), F.array(_build_node(path, F.array(), value))
    )
    return F.coalesce(
        object_mismatches, array_mismatch.cast(_NODE_ARRAY_SCHEMA), F.array()
    )


def _collect_leaves(nodes: Column, path_filter: Callable[[Column], Column]) -> Column:
    """Traverse `nodes` breadth-first and return the leaves whose path passes `path_filter`."""

    def build_state(frontier: Column, leaves: Column) -> Column:
        return F.struct(frontier.alias("level"), leaves.alias("found"))

    def expand_level(state: Column, _: Column) -> Column:
        def build_next_state(children: Column) -> Column:
            def is_matching_leaf(node: Column, index: Column) -> Column:
                return (F.size(children[index]) == 0) & path_filter(node["path"])

            leaves = F.concat(
                state["found"], F.filter(state["level"], is_matching_leaf)
            )
            return build_state(F.flatten(children), leaves)

        return F.transform(
            F.array(F.transform(state["level"], _get_child_nodes)), build_next_state
        )[0]

    def expand_levels(state: Column, num_levels: Column) -> Column:
        next_state = F.aggregate(F.sequence(F.lit(1), num_levels), state, expand_level)
        return F.when(F.size(state["level"]) > 0, next_state).otherwise(state)

    # `aggregate` cannot exit early, so expand levels in growing batches, skipped once no nodes remain.
    batch_sizes = F.lit(
        [4**exponent for exponent in range(MAX_DEPTH.bit_length() // 2 + 1)]
    )
    initial_state = build_state(
        nodes.cast(_NODE_ARRAY_SCHEMA), F.array().cast(_NODE_ARRAY_SCHEMA)
    )
    return F.aggregate(batch_sizes, initial_state, expand_levels)["found"]


def _get_child_nodes(parent: Column) -> Column:
    path = parent["path"]
    positions = parent["positions"]
    value = parent["value"]

    def build_element_node(item: Column, index: Column) -> Column:
        path_segment = F.array(F.lit(None).cast("string"))
        return _build_node(
            F.concat(path, path_segment), F.concat(positions, F.array(index)), item
        )

    members = _build_member_nodes(
        path, positions, F.map_entries(value.try_cast("map<string, variant>"))
    )
    return F.coalesce(
        members,
        F.transform(value.try_cast("array<variant>"), build_element_node),
        F.array(),
    )


def _build_member_nodes(path: Column, positions: Column, entries: Column) -> Column:
    def build_member_node(entry: Column) -> Column:
        return _build_node(
            F.concat(path, F.array(entry["key"])), positions, entry["value"]
        )

    return F.transform(entries, build_member_node)


def _build_node(path: Column, positions: Column, value: Column) -> Column:
    return F.struct(
        path.alias("path"), positions.alias("positions"), value.alias("value")
    )


def _iter_key_paths(
    schema: DataType, keys: tuple[str, ...]
) -> Iterator[tuple[str, ...]]:
    if isinstance(schema, ArrayType):
        yield from _iter_key_paths(schema.elementType, keys)
        return
    yield keys
    for field in schema if isinstance(schema, StructType) else ():
        yield from _iter_key_paths(field.dataType, (*keys, field.name))
