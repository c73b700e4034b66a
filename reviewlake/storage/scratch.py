"""Materialize intermediate results in the cluster's shared checkpoint folder.

Writing to Parquet truncates lineage, survives executor loss, gives the planner accurate size
statistics and allows column pruning for each consumer. This module only deletes folders that it
has named and created itself.
"""

import tempfile
from functools import cache
from uuid import uuid4

from pyspark.sql import DataFrame, SparkSession

from reviewlake.storage import files

CHECKPOINT_SETTING = "spark.checkpoint.dir"


class Scratch:
    """A private temporary folder, deleted on `close` or when the application exits."""

    def __init__(self, spark: SparkSession, **parquet_options: str):
        self._spark = spark
        self._parquet_options = parquet_options
        self._path = (
            f"{_get_application_folder(spark, get_shared_folder(spark))}/s{uuid4().hex}"
        )

    @property
    def path(self) -> str:
        """The path of the scratch folder."""
        return self._path

    def save(self, rows: DataFrame) -> DataFrame:
        """Write `rows` to Parquet and return a DataFrame backed by the written files."""
        path = f"{self._path}/{uuid4().hex}"
        rows.write.options(**self._parquet_options).parquet(path)
        return self._spark.read.schema(rows.schema).parquet(files.glob_escaped(path))

    def close(self) -> None:
        """Delete the folder; DataFrames returned by `save` can no longer be read."""
        fs, folder = files.get_fs_and_path(self._spark, self._path)
        fs.delete(folder, True)


def materialize(rows: DataFrame) -> DataFrame:
    """Materialize `rows` in scratch storage, where they stay until the application exits."""
    return Scratch(rows.sparkSession).save(rows)


def get_shared_folder(spark: SparkSession) -> str:
    """Return the checkpoint folder, falling back to a temporary folder in local mode only."""
    sc = spark.sparkContext
    folder = spark.conf.get(CHECKPOINT_SETTING, None) or sc.getCheckpointDir()
    if folder:
        return folder
    if sc.master.partition("[")[0] != "local":
        raise RuntimeError(
            f"Set {CHECKPOINT_SETTING} to a folder that all executors can reach"
        )
    sc.setCheckpointDir(tempfile.mkdtemp(prefix="reviewlake-"))
    return sc.getCheckpointDir()


@cache
def _get_application_folder(spark: SparkSession, parent: str) -> str:
    path = files.qualify_path(spark, f"{parent}/reviewlake-{uuid4().hex}")
    fs, folder = files.get_fs_and_path(spark, path)
    fs.mkdirs(folder)
    fs.deleteOnExit(folder)
    return path
