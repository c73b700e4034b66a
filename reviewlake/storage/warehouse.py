"""A Parquet warehouse with atomic multi-table commits.

Plain Parquet cannot overwrite a table that is being read, or update parent and child tables
atomically. Instead, every write goes to a new folder, and a small versioned commit file then
records the paths of all tables along with markers for the applied batches. A job that stops before
writing the commit file leaves the tables unchanged.
"""

import json
from bisect import bisect_left
from collections.abc import Iterator, Mapping, Sequence
from contextlib import closing, contextmanager
from dataclasses import replace
from threading import RLock
from uuid import uuid4

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from reviewlake.operators.joins import null_safe_join
from reviewlake.operators.views import View
from reviewlake.storage import files
from reviewlake.storage.catalog import PublishedLayers
from reviewlake.storage.scratch import Scratch
from reviewlake.storage.table import BATCH_COLUMN, Table

_WRITE_LOCKS: dict[str, RLock] = {}


class ConcurrentWriteError(RuntimeError):
    """Another application committed first. This transaction was not committed, so retry it."""


class Snapshot:
    """The tables of a warehouse, named like `bronze.reviews`, and the `marks` that jobs keep."""

    def __init__(
        self, spark: SparkSession, version: int, tables: Mapping, marks: Mapping
    ):
        self.spark = spark
        self.version = version
        self.tables: dict[str, Table] = dict(tables)
        self.marks: dict[str, int | str | None] = dict(marks)

    def has(self, name: str) -> bool:
        """Return whether the table exists."""
        return name in self.tables

    def change_count(self, name: str) -> int:
        """Return the number of times a table's data has been modified."""
        return self.marks.get(f"changes:{name}", 0)

    def read(self, name: str) -> DataFrame:
        """Read a table. Later changes do not affect the returned DataFrame."""
        if name not in self.tables:
            raise LookupError(f"The warehouse has no table {name}")
        return self.tables[name].read(self.spark)

    def read_candidates(self, name: str, keys: DataFrame) -> DataFrame:
        """Read the rows of a table that match `keys`. The result may include false positives."""
        return self.tables[name].read_candidates(self.spark, keys)

    def read_or_empty(self, name: str, schema: StructType) -> DataFrame:
        """Read a table, or return an empty DataFrame with `schema` if it does not exist."""
        return self.tables.get(name, Table(schema)).read(self.spark)


class Transaction(Snapshot):
    """Uncommitted changes to `base`, visible to the transaction's own reads.

    Threads may write to different tables. `views` are published with the tables on commit.
    """

    def __init__(self, base: Snapshot, location: str, scratch: Scratch):
        super().__init__(base.spark, base.version, base.tables, base.marks)
        self.base = base
        self.views: dict[str, View] = {}
        self._location = location
        self._scratch = scratch

    def claim_batch(self, writer_id: str, batch_id: int = 0) -> bool:
        """Record a writer's batch in this commit. Return False if it was already applied."""
        if self.marks.get(writer_id, -1) >= batch_id:
            return False
        self.marks[writer_id] = batch_id
        return True

    def stage(self, df: DataFrame) -> DataFrame:
        """Materialize a DataFrame for reuse. It is readable until the transaction ends."""
        return self._scratch.save(df)

    def write(self, name: str, df: DataFrame, files_by: str | None = None) -> Table:
        """Write data files for a table without adding them to it.

        With `files_by`, the output is partitioned by that column, so readers filtering on it can
        skip files. Partition folders use a hash, because values may be empty or differ only in
        case. Rebalancing still spreads a skewed value across many tasks.
        """
        folder = self._new_folder(name)
        versioned = self._stamped(df)
        if files_by is None:
            versioned.write.parquet(folder)
        else:
            rebalanced = versioned.withColumn("_group", F.md5(files_by)).hint(
                "rebalance", "_group"
            )
            rebalanced.write.partitionBy("_group").parquet(folder)
        return Table(df.schema, (folder,))

    def write_split(
        self, name: str, df: DataFrame, condition: Column
    ) -> tuple[Table, Table]:
        """Write rows matching `condition` and all remaining rows as two tables in a single pass."""
        folder = self._new_folder(name)
        flagged = self._stamped(df).withColumn("_passes", condition.eqNullSafe(True))
        flagged.write.partitionBy("_passes").parquet(folder)

        def get_partition_table(path: str) -> Table:
            return Table(df.schema, (path,) if files.exists(self.spark, path) else ())

        return get_partition_table(f"{folder}/_passes=true"), get_partition_table(
            f"{folder}/_passes=false"
        )

    def replace(self, name: str, source: DataFrame | Table) -> None:
        """Overwrite the table with `source`."""
        self.tables[name] = self._written(name, source)
        self.marks[f"changes:{name}"] = self.change_count(name) + 1

    def append(self, name: str, source: DataFrame | Table) -> None:
        """Append rows, adding any new columns to the table schema."""
        new_data = self._written(name, source)
        self.replace(
            name, self.tables[name].plus(new_data) if self.has(name) else new_data
        )

    def append_new(self, name: str, df: DataFrame, keys: Sequence[str]) -> DataFrame:
        """Append and return the rows with new keys. Keys in `df` must be unique and non-null.

        Existing keys are first narrowed by a semi join with `df`. Spark can broadcast a small
        batch for that join, whereas a direct anti join would always shuffle the whole table.
        """
        if self.has(name):
            df = self.stage(df)
            # IDs increase over time, so filtering on the batch's key range skips older files.
            in_key_range = F.col(keys[0]).between(
                *df.agg(F.min(keys[0]), F.max(keys[0])).first()
            )
            existing_keys = null_safe_join(
                self.read(name).filter(in_key_range).select(*keys),
                df,
                keys,
                "left_semi",
            )
            df = null_safe_join(df, existing_keys, keys, "left_anti")
        new_data = self.write(name, df)
        self.append(name, new_data)
        return new_data.read(self.spark)

    def upsert(self, name: str, source: DataFrame | Table, keys: Sequence[str]) -> None:
        """Upsert `source` (one row per key), replacing committed rows without reading them."""
        new_data = self._written(name, source)
        self.remove(name, new_data.only(*keys))
        self.append(name, new_data)

    def remove(self, name: str, keys: DataFrame | Table) -> None:
        """Delete previously committed rows that match `keys` by writing tombstones."""
        if (table := self.tables.get(name)) is None:
            return
        keys = self._written(f"{name}.removed", keys)
        if table.removed and table.removed.schema.names != keys.schema.names:
            table = self.rewritten(name, table)
        tombstones = table.removed.plus(keys) if table.removed else keys
        self.replace(name, replace(table, removed=tombstones))

    def drop(self, name: str) -> None:
        """Drop a table if it exists, leaving its files in place."""
        self.tables.pop(name, None)

    def rewritten(self, name: str, table: Table) -> Table:
        """Compact live rows into a new, unregistered folder, preserving their batch numbers."""
        folder = self._new_folder(name)
        table.read_batches(self.spark).hint("rebalance").write.parquet(folder)
        return Table(table.schema, (folder,))

    def _stamped(self, df: DataFrame) -> DataFrame:
        return df.selectExpr("*", f"{self.version + 1}L AS {BATCH_COLUMN}")

    def _written(self, name: str, source: DataFrame | Table) -> Table:
        return source if isinstance(source, Table) else self.write(name, source)

    def _new_folder(self, name: str) -> str:
        return f"{self._location}/{name.replace('.', '/')}/v{self.version + 1}-{uuid4().hex}"


class Warehouse:
    """A set of tables under one root folder, on any file system that Spark can write to.

    Once its layers are published to the Spark catalog, every commit keeps the catalog in sync.
    """

    def __init__(self, spark: SparkSession, location: str):
        self.spark = spark
        self.location = files.qualify_path(spark, location)
        self._layers = PublishedLayers(spark, self.location)

    def snapshot(self) -> Snapshot:
        """Return a snapshot of the latest committed version."""
        version = self._latest_version()
        if not version:
            return Snapshot(self.spark, 0, {}, {})
        state = json.loads(files.read_text(self.spark, self._state_file(version)))
        tables = {
            name: Table.from_json(table) for name, table in state["tables"].items()
        }
        return Snapshot(self.spark, version, tables, state["marks"])

    def read(self, name: str) -> DataFrame:
        """Read a table from the latest snapshot."""
        return self.snapshot().read(name)

    @contextmanager
    def transaction(self) -> Iterator[Transaction]:
        """Open a transaction that commits when the `with` block exits, or aborts if it raises.

        Transactions within one application are serialized by a lock.
        """
        with _WRITE_LOCKS.setdefault(self.location, RLock()), closing(
            Scratch(self.spark)
        ) as scratch:
            tx = Transaction(self.snapshot(), self.location, scratch)
            yield tx
            if (tx.tables, tx.marks) != (tx.base.tables, tx.base.marks):
                self._switch_to(tx)
            if tx.views:
                self._layers.create()
            if self._layers.exist():
                self._layers.follow(tx.base.tables, tx.tables)
                self._layers.define(tx.views)

    def save(self, name: str, df: DataFrame) -> DataFrame:
        """Overwrite a table and return a DataFrame backed by the written files."""
        with self.transaction() as tx:
            tx.replace(name, df)
        return tx.read(name)

    def sql_name(self, name: str) -> str:
        """Return the Spark SQL identifier for a published layer, table or view."""
        return self._layers.sql_name(name)

    def published(self, name: str) -> DataFrame:
        """Read a published table or view through the Spark catalog."""
        return self.spark.table(self.sql_name(name))

    def _switch_to(self, tx: Transaction) -> None:
        tables = {name: table.to_json() for name, table in tx.tables.items()}
        state = json.dumps({"tables": tables, "marks": tx.marks})
        try:
            files.publish_text(self.spark, self._state_file(tx.version + 1), state)
        except FileExistsError as error:
            raise ConcurrentWriteError(
                f"Another job has changed {self.location}"
            ) from error

    def _latest_version(self) -> int:
        """Find the latest version. Versions are contiguous, so exponential search avoids a listing."""

        def is_missing(version: int) -> bool:
            return not files.exists(self.spark, self._state_file(version))

        upper_bound = 1
        while not is_missing(upper_bound):
            upper_bound *= 2
        return (
            bisect_left(
                range(upper_bound), True, lo=upper_bound // 2 + 1, key=is_missing
            )
            - 1
        )

    def _state_file(self, version: int) -> str:
        return f"{self.location}/_commits/{version:012d}.json"
