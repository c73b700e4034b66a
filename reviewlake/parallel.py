"""Parallelism helpers that improve cluster utilization."""

from collections.abc import Callable
from concurrent.futures import ThreadPoolExecutor
from typing import Any

from pyspark import inheritable_thread_target
from pyspark.sql import DataFrame, SparkSession

MAX_CONCURRENT_ACTIONS = 8


def run_in_parallel(spark: SparkSession, *actions: Callable[[], Any]) -> list[Any]:
    """Run the actions concurrently, so that a small write does not leave the cluster idle.

    Returns their results in order. If one raises, the rest finish before the exception propagates.
    """
    with_job_properties = inheritable_thread_target(spark)
    with ThreadPoolExecutor(MAX_CONCURRENT_ACTIONS) as pool:
        futures = [pool.submit(with_job_properties(action)) for action in actions]
    return [future.result() for future in futures]


def ensure_parallelism(df: DataFrame) -> DataFrame:
    """Repartition a scan that would leave half of the cores idle, before expensive per-row work.

    Text compresses so well that a single-split file can take seconds to parse. Inputs that already
    have enough partitions are returned unchanged.
    """
    cores = df.sparkSession.sparkContext.defaultParallelism
    return df if 2 * df.rdd.getNumPartitions() > cores else df.repartition(cores)
