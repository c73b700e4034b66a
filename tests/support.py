"""Test helpers for comparing results, simulating crashes and inspecting query plans."""

import math
import os
from collections.abc import Iterable, Iterator
from contextlib import AbstractContextManager, contextmanager, redirect_stdout, suppress
from datetime import datetime
from io import StringIO
from itertools import count
from pathlib import Path
from threading import Lock
from unittest.mock import patch

import duckdb
import pyarrow as pa
import pytest
from pyspark.errors import StreamingQueryException
from pyspark.sql import DataFrame, DataFrameWriter, SparkSession

from reviewlake.sources.folder import TABLE_SCHEMAS
from reviewlake.storage import files
from reviewlake.storage.warehouse import Warehouse


def get_sample_data_dir(name: str) -> str:
    """Return the path of a sample dataset, such as 'sf0.01'."""
    return str(Path(os.environ["TEST_DATA_DIR"]) / name)


def run_sql(sql: str, data_dir: str) -> pa.Table:
    """Run DuckDB SQL over the tables of a data folder."""
    with duckdb.connect() as connection:
        for table in TABLE_SCHEMAS:
            path = Path(data_dir) / f"{table}.parquet"
            if path.exists():
                source = path / "*.parquet" if path.is_dir() else path
                connection.read_parquet(str(source)).create_view(table)
        return connection.sql(sql).to_arrow_table()


def collect_tuples(result: DataFrame | pa.Table | Iterable[tuple]) -> list[tuple]:
    """Collect rows as tuples, preserving order, with timestamps as timezone-aware datetimes."""
    if isinstance(result, DataFrame):
        result = result.toArrow()
    if isinstance(result, pa.Table):
        return list(zip(*(column.to_pylist() for column in result.columns)))
    return [tuple(row) for row in result]


def assert_same_rows(actual, expected) -> None:
    """Assert that rows match in any order. Floats use a small tolerance, and NaN equals NaN."""
    actual, expected = (
        sorted(collect_tuples(rows), key=_sort_key) for rows in (actual, expected)
    )
    for left, right in zip(actual, expected):
        assert len(left) == len(right) and all(
            map(_values_equal, left, right)
        ), f"{left} != {right}"
    assert len(actual) == len(
        expected
    ), f"{len(actual)} rows instead of {len(expected)}"


def assert_matches_sql(df: DataFrame, sql: str, data_dir: str) -> None:
    """Assert that the DataFrame has the same columns and rows as the DuckDB query result."""
    expected = run_sql(sql, data_dir)
    assert df.columns == expected.column_names
    assert_same_rows(df, expected)


def _sort_key(row: tuple) -> tuple[str, str]:
    exact_values = [
        str(value) for value in row if not isinstance(value, (float, datetime))
    ]
    rounded_floats = [f"{value + 0.0:.6e}" for value in row if isinstance(value, float)]
    timestamps = [value.timestamp() for value in row if isinstance(value, datetime)]
    return str(exact_values), str(timestamps + rounded_floats)


def _values_equal(one: object, other: object) -> bool:
    if isinstance(one, float) and isinstance(other, float):
        both_nan = math.isnan(one) and math.isnan(other)
        return both_nan or math.isclose(one, other, rel_tol=1e-12, abs_tol=1e-12)
    return one == other


class Stopped(Exception):
    """Raised to simulate a job crash."""


def expect_crash_before_commit(number: int = 1) -> AbstractContextManager:
    """Inject and expect a crash after the n-th commit is staged but before it is published."""
    return _expect_crash(number, committed=False)


def expect_crash_after_commit(number: int = 1) -> AbstractContextManager:
    """Inject and expect a crash after the n-th commit is published but before it is acknowledged."""
    return _expect_crash(number, committed=True)


@contextmanager
def _expect_crash(number: int, committed: bool) -> Iterator[None]:
    original_publish = files.publish_text
    attempts = count(1)

    def publish_with_crash(*args) -> None:
        should_crash = next(attempts) == number
        if committed or not should_crash:
            original_publish(*args)
        if should_crash:
            raise Stopped("Stopped")

    with patch.object(files, "publish_text", publish_with_crash):
        with pytest.raises((Stopped, StreamingQueryException), match="Stopped"):
            yield


def snapshot_warehouse(warehouse: Warehouse) -> dict[str, list[str]]:
    """Return each table's rows as sorted strings for comparison with ==."""
    snapshot = warehouse.snapshot()
    return {
        name: sorted(map(str, collect_tuples(snapshot.read(name))))
        for name in snapshot.tables
    }


@contextmanager
def settings(spark: SparkSession, values: dict[str, str]) -> Iterator[None]:
    """Temporarily override Spark SQL configuration values."""
    original_values = {name: spark.conf.get(name) for name in values}
    try:
        for name, value in values.items():
            spark.conf.set(name, value)
        yield
    finally:
        for name, value in original_values.items():
            spark.conf.set(name, value)


def get_physical_plan(df: DataFrame, mode: str = "simple") -> str:
    """Return the physical plan as printed by `explain`."""
    with redirect_stdout(StringIO()) as stdout:
        df.explain(mode)
    return stdout.getvalue()


@contextmanager
def written_frames() -> Iterator[list[DataFrame]]:
    """Capture every DataFrame written as Parquet within the block."""
    written_dfs = []
    original_write = DataFrameWriter.parquet

    def record_write(writer: DataFrameWriter, path: str) -> None:
        written_dfs.append(writer._df)
        original_write(writer, path)

    with patch.object(DataFrameWriter, "parquet", record_write):
        yield written_dfs


@contextmanager
def shuffled_bytes(spark: SparkSession) -> Iterator[list[int]]:
    """Capture the total size of new shuffle files for each Parquet write within the block."""
    cleanup_key = "spark.sql.classic.shuffleDependency.fileCleanup.enabled"
    block_manager = spark.sparkContext._jsc.sc().env().blockManager().diskBlockManager()
    local_dirs = [Path(folder) for folder in block_manager.localDirsString()]
    sizes = []
    seen_files = set()
    lock = Lock()
    original_write = DataFrameWriter.parquet

    def measure_new_shuffle_bytes() -> int:
        new_files = {
            path for folder in local_dirs for path in folder.glob("*/shuffle_*.data")
        } - seen_files
        seen_files.update(new_files)
        total_bytes = 0
        for path in new_files:
            with suppress(FileNotFoundError):
                total_bytes += path.stat().st_size
        return total_bytes

    def record_write(writer: DataFrameWriter, path: str) -> None:
        spark.conf.set(cleanup_key, False)
        original_write(writer, path)
        with lock:
            sizes.append(measure_new_shuffle_bytes())

    measure_new_shuffle_bytes()
    with settings(spark, {cleanup_key: "false"}), patch.object(
        DataFrameWriter, "parquet", record_write
    ):
        yield sizes
