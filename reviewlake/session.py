"""Spark session configuration. Apart from the stack size, settings only affect performance."""

from pyspark.sql import SparkSession

# Spark copies variants recursively; JSON nested about 1,000 deep can overflow the default stack.
THREAD_STACK_OPTION = "-Xss16m"

SETTINGS = {
    "spark.driver.defaultJavaOptions": THREAD_STACK_OPTION,
    "spark.executor.defaultJavaOptions": THREAD_STACK_OPTION,
    # AQE uses runtime statistics to split skewed join partitions and broadcast small tables.
    "spark.sql.adaptive.enabled": "true",
    "spark.sql.adaptive.skewJoin.enabled": "true",
    # Prefer shuffled hash join to sort-merge join when every partition of one side fits this limit.
    "spark.sql.adaptive.maxShuffledHashJoinLocalMapThreshold": "64m",
    # Unlike the default encoding, this has the statistics needed for timestamp predicate pushdown.
    "spark.sql.parquet.outputTimestampType": "TIMESTAMP_MICROS",
    # A run generates more classes than the default cache holds, and each micro-batch reuses them.
    "spark.sql.codegen.cache.maxEntries": "2000",
    # Recording the Python call site of every column expression doubles the time to build a plan.
    "spark.python.sql.dataFrameDebugging.enabled": "false",
    "spark.sql.session.timeZone": "UTC",
    "spark.ui.enabled": "false",
}


def session_builder(app_name: str = "reviewlake") -> SparkSession.Builder:
    """Return a builder with `SETTINGS` applied. Callers set master, resources and partitions."""
    return SparkSession.builder.appName(app_name).config(map=SETTINGS)
