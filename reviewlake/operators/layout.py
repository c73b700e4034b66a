"""Normalize schemaless JSON into tables, with one column per path and one child table per array.

Schema evolution is additive, and a column never changes type. Incompatible values go to a sibling
column: `votes` stays numeric and `votes__string` stores the strings. Each column's metadata holds
its JSON path, so the layout can be restored from the stored tables.
"""

import json
import re
from collections.abc import Collection, Mapping, Sequence
from dataclasses import dataclass, field

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import ArrayType, BooleanType, DataType, StructType

from reviewlake.functions.json_leaves import Path
from reviewlake.functions.json_values import instant, get_nested_field, cast_to_schema
from reviewlake.operators.nesting import PATH_SEPARATOR, explode_child_rows
from reviewlake.schemas import DOUBLE, LONG, STRING, TIMESTAMP

COLUMN_TYPES = {
    t.simpleString(): t for t in (BooleanType(), LONG, DOUBLE, TIMESTAMP, STRING)
}
WIDER_TYPE = {"bigint": "double", "timestamp": "string"}
CHILD_LINEAGE = ("_row_id", "_parent_id", "_list_idx", "_root_id", "_load_id")
PATH_METADATA = "json_path"


@dataclass(frozen=True)
class PathColumn:
    """A column that stores the values of one type at one JSON path."""

    name: str
    path: Path
    type: str


@dataclass
class PathTable:
    """The root table, or the child table of one array."""

    name: str
    columns: list[PathColumn] = field(default_factory=list)


class Layout:
    """Maps each JSON path to a table and column. `tables` is keyed by each table's array path.

    Args:
        root: The name of the root table, also used as the prefix of child table names.
        lineage: The root table's lineage columns, including `_row_id` and `_load_id`.
        schemas: The schemas of the tables produced by an earlier `split`, keyed by table name.
    """

    def __init__(
        self, root: str, lineage: Sequence[str], schemas: Mapping[str, StructType]
    ):
        self._root, self._lineage = root, lineage
        self.tables: dict[Path, PathTable] = {(): PathTable(root)}
        for name, schema in schemas.items():
            row_id, *columns = _path_columns(schema)
            self.tables[row_id.path] = PathTable(name, columns)

    def declare(self, schema: DataType, path: Path = ()) -> None:
        """Add tables and columns for all fields of a schema."""
        if isinstance(schema, StructType):
            for child in schema:
                self.declare(child.dataType, (*path, child.name))
        elif isinstance(schema, ArrayType):
            self.declare(schema.elementType, (*path, None))
        else:
            self.add(path, schema.simpleString(), declared=True)

    def add(self, path: Path, value_type: str | None, declared: bool = False) -> None:
        """Ensure a table for each array on `path` and, unless the type is None, a value column.

        Undeclared values that look like timestamps get a string column to preserve the raw text.
        """
        array_paths = _list_paths(path)
        for array_path in array_paths:
            if array_path not in self.tables:
                name = PATH_SEPARATOR.join([self._root, *_sanitize_keys(array_path)])
                self.tables[array_path] = PathTable(
                    _make_unique_name(name, "list", self.column_names())
                )
        columns = self.tables[array_paths[-1]].columns
        compatible = (value_type, WIDER_TYPE.get(value_type))
        if value_type is None or any(
            c.path == path and c.type in compatible for c in columns
        ):
            return
        if value_type == "timestamp" and not declared:
            value_type = "string"
        name = (
            PATH_SEPARATOR.join(_sanitize_keys(path[len(array_paths[-1]) :])) or "value"
        )
        existing = [
            *self._lineage,
            *CHILD_LINEAGE,
            *(column.name for column in columns),
        ]
        columns.append(
            PathColumn(_make_unique_name(name, value_type, existing), path, value_type)
        )

    def size(self) -> int:
        """Return the total number of tables and columns."""
        return sum(1 + len(table.columns) for table in self.tables.values())

    def column_names(self) -> dict[str, set[str]]:
        """Return the current data column names of each table."""
        return {
            table.name: {c.name for c in table.columns}
            for table in self.tables.values()
        }

    def split(self, documents: DataFrame, column: str) -> dict[str, DataFrame]:
        """Normalize the JSON in the variant `column` into one DataFrame per table."""
        root_df = documents.withColumns(
            {"_root_id": F.col("_row_id"), "_element": F.col(column)}
        )
        dfs = {(): root_df}
        for array_path in sorted(self.tables, key=len)[1:]:
            parent_path = _list_paths(array_path)[-2]
            keys = array_path[len(parent_path) : -1]
            items = get_nested_field(F.col("_element"), *keys).try_cast(
                "array<variant>"
            )
            dfs[array_path] = explode_child_rows(
                dfs[parent_path], items, ["_root_id", "_load_id"]
            )
        return {
            table.name: self._rows(path, dfs[path])
            for path, table in self.tables.items()
        }

    def _rows(self, array_path: Path, df: DataFrame) -> DataFrame:
        """Build one table's rows, routing each value to its path's first compatible column."""
        table = self.tables[array_path]
        lineage = CHILD_LINEAGE if array_path else self._lineage
        aliases = {
            column.path: f"_{index}" for index, column in enumerate(table.columns)
        }
        extracted = (
            get_nested_field(F.col("_element"), *path[len(array_path) :]).alias(alias)
            for path, alias in aliases.items()
        )
        columns = [_alias_with_path(F.col("_row_id"), "_row_id", array_path)]
        columns += [F.col(name) for name in lineage if name != "_row_id"]
        unassigned_by_path: dict[Path, Column] = {}
        for column in table.columns:
            value = cast_to_schema(
                F.col(aliases[column.path]), COLUMN_TYPES[column.type]
            )
            is_unassigned = unassigned_by_path.get(column.path, F.lit(True))
            columns.append(
                _alias_with_path(F.when(is_unassigned, value), column.name, column.path)
            )
            unassigned_by_path[column.path] = is_unassigned & value.isNull()
        return df.select(*lineage, *extracted).select(*columns)


def get_field_at_path(df: DataFrame, path: Path, data_type: DataType) -> Column:
    """Return the value at `path` in a table built by `split`; null if absent or of another type."""
    target_type = data_type.simpleString()
    values = [F.lit(None).cast(data_type)]
    for column in _path_columns(df.schema)[1:]:
        if column.path != path:
            continue
        if column.type == target_type or (column.type, target_type) == (
            "bigint",
            "double",
        ):
            values.append(F.col(column.name).cast(data_type))
        elif (column.type, target_type) == ("string", "timestamp"):
            values.append(instant(F.col(column.name)))
    return F.coalesce(*values)


def _alias_with_path(value: Column, name: str, path: Path) -> Column:
    return value.alias(name, metadata={PATH_METADATA: json.dumps(path)})


def _path_columns(schema: StructType) -> list[PathColumn]:
    """Return the columns with path metadata. The first, `_row_id`, has the table's array path."""
    return [
        PathColumn(
            c.name,
            tuple(json.loads(c.metadata[PATH_METADATA])),
            c.dataType.simpleString(),
        )
        for c in schema
        if PATH_METADATA in c.metadata
    ]


def _list_paths(path: Path) -> list[Path]:
    """Return the empty root path, followed by the path of each array along `path`."""
    return [(), *(path[: end + 1] for end, key in enumerate(path) if key is None)]


def _sanitize_keys(path: Path) -> list[str]:
    return [
        re.sub(r"[^0-9A-Za-z_]", "_", key) or "_" for key in path if key is not None
    ]


def _make_unique_name(name: str, suffix: str, existing: Collection[str]) -> str:
    """Append `suffix` to `name` until it differs from all `existing` names, ignoring case."""
    while name.lower() in map(str.lower, existing):
        name += PATH_SEPARATOR + suffix
    return name
