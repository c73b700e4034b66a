"""Publish a warehouse's layers to the Spark catalog.

Each layer is a database. A stored table is published as a view over external tables, one per
folder, because a session caches a table's file listing but resolves a view on every query. All
sessions that share the catalog therefore see newly loaded data without a refresh.
"""

import re
from collections.abc import Mapping
from functools import partial
from hashlib import sha256

from pyspark.sql import SparkSession

from reviewlake.operators.views import View, quote_sql_string
from reviewlake.parallel import run_in_parallel
from reviewlake.storage import files
from reviewlake.storage.table import BATCH_COLUMN, Table

LAYERS = ("bronze", "silver", "gold")
_FOLDERS = "folders"


class PublishedLayers:
    """A warehouse's databases, prefixed with its folder name and a hash of its full location."""

    def __init__(self, spark: SparkSession, location: str):
        self._spark, self._location = spark, location
        folder_slug = re.sub("[^0-9a-z]+", "_", location.rpartition("/")[2].lower())
        self._prefix = f"{folder_slug}_{_short_hash(location)}"

    def sql_name(self, name: str) -> str:
        """The name in SQL of a layer, such as `gold`, or of `gold.product_summary`."""
        return f"{self._prefix}_{name}"

    def exist(self) -> bool:
        """Return whether the layer databases exist in the catalog."""
        return self._spark.catalog.databaseExists(self.sql_name(_FOLDERS))

    def create(self) -> None:
        """Create the databases. They have no managed tables, so dropping one deletes no data."""
        if self.exist():
            return
        for layer in (*LAYERS, _FOLDERS):
            path = quote_sql_string(f"{self._location}/_catalog/{layer}")
            self._spark.sql(
                f"CREATE SCHEMA IF NOT EXISTS {self.sql_name(layer)} LOCATION {path}"
            )

    def follow(
        self, previous: Mapping[str, Table], current: Mapping[str, Table]
    ) -> None:
        """Sync the catalog with the `current` tables, dropping entries found only in `previous`."""
        previous, current = (
            {
                name: table
                for name, table in tables.items()
                if name.partition(".")[0] in LAYERS
            }
            for tables in (previous, current)
        )
        run_in_parallel(
            self._spark, *(partial(self._point, *item) for item in current.items())
        )
        for name in previous.keys() - current.keys():
            self._spark.sql(f"DROP VIEW IF EXISTS {self.sql_name(name)}")
        for external_table in self._folder_names(previous) - self._folder_names(
            current
        ):
            self._spark.sql(f"DROP TABLE IF EXISTS {external_table}")

    def define(self, views: Mapping[str, View]) -> None:
        """Create or replace views over the published tables."""
        queries = {
            name: view.sql(self.sql_name(view.source)) for name, view in views.items()
        }
        run_in_parallel(
            self._spark, *(partial(self._replace, *item) for item in queries.items())
        )

    def _point(self, name: str, table: Table) -> None:
        catalog = self._spark.catalog
        view_name = self.sql_name(name)
        comment = f"Stored table, state {_short_hash(repr(table))}"
        if (
            catalog.tableExists(view_name)
            and catalog.getTable(view_name).description == comment
        ):
            return
        query = f"SELECT * EXCEPT ({BATCH_COLUMN}) FROM ({self._scan(table)}) stored"
        if table.removed:
            query += f" LEFT ANTI JOIN ({self._scan(table.removed)}) removed ON {table.is_hidden}"
        self._replace(name, query, comment)

    def _replace(self, name: str, query: str, comment: str = "View") -> None:
        view_name = self.sql_name(name)
        self._spark.sql(
            f"CREATE OR REPLACE VIEW {view_name} COMMENT '{comment}' AS {query}"
        )

    def _scan(self, table: Table) -> str:
        """Register each folder as an external table and return a query that unions them."""
        schema_ddl = table.stored_schema.toNullable().toDDL()
        for path in table.paths:
            self._spark.sql(
                f"CREATE TABLE IF NOT EXISTS {self._folder_name(table, path)} ({schema_ddl})"
                " USING parquet OPTIONS (recursiveFileLookup true)"
                f" LOCATION {quote_sql_string(files.glob_escaped(path))}"
            )
        scans = (f"TABLE {self._folder_name(table, path)}" for path in table.paths)
        empty_query = f"SELECT inline(slice(array(from_json('', {quote_sql_string(schema_ddl)})), 1, 0))"
        return " UNION ALL ".join(scans) or empty_query

    def _folder_names(self, tables: Mapping[str, Table]) -> set[str]:
        parts = (
            part for table in tables.values() for part in (table, table.removed) if part
        )
        return {self._folder_name(part, path) for part in parts for path in part.paths}

    def _folder_name(self, table: Table, path: str) -> str:
        return self.sql_name(
            f"{_FOLDERS}.f{_short_hash(path)}_{_short_hash(table.schema.simpleString())}"
        )


def _short_hash(text: str) -> str:
    return sha256(text.encode()).hexdigest()[:12]
