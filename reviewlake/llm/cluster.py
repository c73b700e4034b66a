"""Cluster utilities for shipping code, sizing Arrow batches and limiting shuffle disk usage."""

import io
import zipfile
from collections.abc import Callable
from dataclasses import dataclass
from functools import cache
from importlib.resources import files as package_files
from importlib.resources.abc import Traversable
from threading import Lock

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from reviewlake.operators.joins import union_all
from reviewlake.storage import files
from reviewlake.storage.scratch import Scratch, materialize

BATCH_BYTES = 4 << 20
MAX_BROADCAST_BYTES = 32 << 20
_BATCH_BYTES_SETTING = "spark.sql.execution.arrow.maxBytesPerBatch"
_SHUFFLE_CLEANUP_SETTING = "spark.sql.classic.shuffleDependency.fileCleanup.enabled"
_PACKAGE = __name__.partition(".")[0]
_PACKAGE_UPLOAD_LOCK = Lock()

# Predicate that tests whether a key belongs to the current pass.
Share = Callable[[Column | str], Column]


def prepare_workers(spark: SparkSession) -> None:
    """Ship this package to the Python workers and limit Arrow batches to about `BATCH_BYTES`.

    Spark's default batch size suits narrow rows; with full documents it would dominate worker
    memory usage. A batch size already configured on the session is left unchanged.
    """
    if spark.conf.get(_BATCH_BYTES_SETTING, None) is None:
        spark.conf.set(_BATCH_BYTES_SETTING, BATCH_BYTES)
    with _PACKAGE_UPLOAD_LOCK:
        if not any(
            path.endswith(f"/{_PACKAGE}.zip") for path in spark.sparkContext.listFiles
        ):
            path = f"{Scratch(spark).path}/{_PACKAGE}.zip"
            files.write_bytes(spark, path, _zip_package())
            spark.sparkContext.addPyFile(path)


def settle(df: DataFrame, scratch: Scratch | None = None) -> DataFrame:
    """Materialize a DataFrame in the shared checkpoint directory and clean up its shuffle files.

    The result is readable until `scratch` is closed or, if omitted, until the application ends.
    """
    conf = df.sparkSession.conf
    previous_setting = conf.get(_SHUFFLE_CLEANUP_SETTING)
    conf.set(_SHUFFLE_CLEANUP_SETTING, True)
    try:
        return scratch.save(df) if scratch else materialize(df)
    finally:
        conf.set(_SHUFFLE_CLEANUP_SETTING, previous_setting)


@dataclass(frozen=True)
class MultiPassRunner:
    """Runs steps in hash-partitioned passes, limiting shuffle files to about `max_bytes` a pass."""

    scratch: Scratch
    max_bytes: int

    def settle(self, step: Callable[[Share], DataFrame], size: int) -> DataFrame:
        """Materialize each pass of `step` and union the results.

        `step` must process each key independently. `size` is its total shuffle size in bytes.
        """
        num_passes = max(1, -(-size // self.max_bytes))

        def make_key_filter(pass_index: int) -> Share:
            return lambda key: F.pmod(F.xxhash64(key), num_passes) == pass_index

        return union_all(
            settle(step(make_key_filter(i)), self.scratch) for i in range(num_passes)
        )


def broadcast_if_small(df: DataFrame) -> DataFrame:
    """Mark a materialized DataFrame for broadcast if its JSON size fits `MAX_BROADCAST_BYTES`.

    This avoids shuffling the other side of the join, which usually holds full document text.
    """
    size_bytes = df.agg(F.sum(F.octet_length(F.to_json(F.struct("*"))))).first()[0]
    return F.broadcast(df) if (size_bytes or 0) <= MAX_BROADCAST_BYTES else df


@cache
def _zip_package() -> bytes:
    def add_directory(directory: Traversable, path: str) -> None:
        for entry in directory.iterdir():
            if entry.is_dir():
                add_directory(entry, f"{path}/{entry.name}")
            elif entry.name.endswith(".py"):
                archive.writestr(f"{path}/{entry.name}", entry.read_bytes())

    buffer = io.BytesIO()
    with zipfile.ZipFile(buffer, "w") as archive:
        add_directory(package_files(_PACKAGE), _PACKAGE)
    return buffer.getvalue()
