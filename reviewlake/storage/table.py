"""A table stored as an append-only set of Parquet folders."""

from __future__ import annotations

from dataclasses import dataclass, replace

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from reviewlake.operators.joins import bloom_prefilter
from reviewlake.storage import files

# The commit version that wrote a row. Imported files lack it and are treated as the oldest.
BATCH_COLUMN = "_batch"


@dataclass(frozen=True)
class Table:
    """Parquet files and folders read with one schema. Columns missing from a file read as null.

    `removed` is a plain table of tombstone keys. A row is filtered out on read if a later batch
    wrote a tombstone for its key, so replacing rows does not rewrite the existing files.
    """

    schema: StructType
    paths: tuple[str, ...] = ()
    removed: Table | None = None

    @property
    def stored_schema(self) -> StructType:
        """The table schema plus `BATCH_COLUMN`."""
        return StructType(list(self.schema)).add(BATCH_COLUMN, "long")

    @property
    def is_hidden(self) -> str:
        """The SQL join condition matching a `stored` row to a newer tombstone in `removed`."""
        same_key = (
            f"stored.{key} <=> removed.{key}" for key in self.removed.schema.names
        )
        return " AND ".join(
            [*same_key, f"coalesce(stored.{BATCH_COLUMN}, 0) < removed.{BATCH_COLUMN}"]
        )

    def read(self, spark: SparkSession) -> DataFrame:
        """Read the table, excluding deleted rows."""
        if self.removed is None:
            return self._scan(spark, self.schema)
        return self.read_batches(spark).drop(BATCH_COLUMN)

    def read_batches(self, spark: SparkSession) -> DataFrame:
        """Read the table with `BATCH_COLUMN`, excluding deleted rows."""
        return self._visible(self._scan(spark, self.stored_schema))

    def read_candidates(self, spark: SparkSession, keys: DataFrame) -> DataFrame:
        """Read rows that may match `keys`, applying `bloom_prefilter` before the tombstone join."""
        return self._visible(
            bloom_prefilter(self._scan(spark, self.stored_schema), keys)
        ).drop(BATCH_COLUMN)

    def plus(self, other: Table) -> Table:
        """Return a table with the paths of `other` appended and the two schemas merged."""
        existing_types = {
            field.name: field.dataType.simpleString() for field in self.schema
        }
        for field in other.schema:
            new_type = field.dataType.simpleString()
            if existing_types.get(field.name, new_type) != new_type:
                raise ValueError(
                    f"Column {field.name} is {existing_types[field.name]}, not {new_type}"
                )
        new_fields = [
            field for field in other.schema if field.name not in existing_types
        ]
        return Table(
            StructType(self.schema.fields + new_fields),
            self.paths + other.paths,
            self.removed,
        )

    def only(self, *columns: str) -> Table:
        """Return a table over the same files, projected to `columns`."""
        return replace(self, schema=StructType([self.schema[name] for name in columns]))

    def without_column(self, column: str) -> Table:
        """Return a table over the same files, with `column` dropped from the schema."""
        return self.only(*(name for name in self.schema.names if name != column))

    def to_json(self) -> dict:
        """Return the table metadata as a JSON-serializable dict."""
        tombstones = self.removed and self.removed.to_json()
        return {
            "schema": self.schema.jsonValue(),
            "paths": self.paths,
            "removed": tombstones,
        }

    @classmethod
    def from_json(cls, metadata: dict) -> Table:
        """Build a table from the output of `to_json`."""
        tombstones = metadata.get("removed") and cls.from_json(metadata["removed"])
        return cls(
            StructType.fromJson(metadata["schema"]),
            tuple(metadata["paths"]),
            tombstones,
        )

    def _visible(self, df: DataFrame) -> DataFrame:
        if self.removed is None:
            return df
        tombstones = self.removed.read_batches(df.sparkSession).alias("removed")
        return df.alias("stored").join(tombstones, F.expr(self.is_hidden), "left_anti")

    def _scan(self, spark: SparkSession, schema: StructType) -> DataFrame:
        if not self.paths:
            null_row = F.lit(None).cast(schema).alias("row")
            return spark.range(0).select(null_row).select("row.*").limit(0)
        reader = spark.read.schema(schema).option("recursiveFileLookup", True)
        return reader.parquet(*map(files.glob_escaped, self.paths))
