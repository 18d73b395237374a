"""Spark session configuration and shared execution helpers."""

from collections.abc import Callable, Iterator, Mapping
from concurrent.futures import ThreadPoolExecutor
from contextlib import contextmanager
from typing import Any

from pyspark import inheritable_thread_target
from pyspark.sql import DataFrame, SparkSession

# These settings affect performance, memory use and file layout, but not results.
DEFAULT_SPARK_CONF = {
    # Spark's default timestamp type has no Parquet statistics, which prevents data skipping on time filters.
    "spark.sql.parquet.outputTimestampType": "TIMESTAMP_MICROS",
    # JSON and hourly series compress so well that even a 1 MB file is worth splitting.
    "spark.sql.files.openCostInBytes": "131072",
    # Each task sorts its entire partition. An hourly row takes about 4 bytes on disk, 20 in a shuffle and 200 in the
    # sort, so Spark's default partition sizes of 128 and 64 MB would need gigabytes of memory and spill to disk.
    "spark.sql.files.maxPartitionBytes": "8m",
    "spark.sql.adaptive.advisoryPartitionSizeInBytes": "16m",
    # Above this many groups per task (default 128), Spark falls back to sort-based aggregation instead of keeping a
    # sketch per region.
    "spark.sql.objectHashAggregate.sortBased.fallbackThreshold": "4096",
}

# A full page is about 1 MB of text, so Spark's default batch size of 4096 rows would exhaust executor memory. Smaller
# batches slow other scans slightly, so this is only applied once a table of pages or documents is read.
PAGE_SCAN_CONF = {"spark.sql.parquet.columnarReaderBatchSize": "256"}

# These can only be set before a session starts.
_STARTUP_CONF = {
    "spark.sql.codegen.cache.maxEntries": "2000",
    "spark.python.sql.dataFrameDebugging.enabled": "false",
    "spark.ui.enabled": "false",
    "spark.ui.showConsoleProgress": "false",
}


def session_builder(app_name: str = "wattbook") -> SparkSession.Builder:
    """Return a builder for a UTC session. Master, memory and partition counts are left to the deployment."""
    return (
        SparkSession.builder.appName(app_name)
        .config(map=_STARTUP_CONF)
        .config("spark.sql.session.timeZone", "UTC")
    )


def apply_default_conf(
    spark: SparkSession, defaults: Mapping[str, str] = DEFAULT_SPARK_CONF
) -> SparkSession:
    """Apply defaults for any settings that are not already set, and return the session."""
    for key, value in defaults.items():
        if spark.conf.get(key, None) is None:
            spark.conf.set(key, value)
    return spark


def limit_listing_parallelism(spark: SparkSession) -> SparkSession:
    """Cap file listing parallelism. Spark runs one listing task per path, which is slower than reading small files."""
    max_tasks = max(32, 2 * spark.sparkContext.defaultParallelism)
    return apply_default_conf(
        spark,
        {"spark.sql.sources.parallelPartitionDiscovery.parallelism": str(max_tasks)},
    )


def get_shuffle_partitions(spark: SparkSession) -> int:
    """Return the initial number of shuffle partitions, before AQE coalesces small ones."""
    initial_partitions = spark.conf.get(
        "spark.sql.adaptive.coalescePartitions.initialPartitionNum", None
    )
    return int(initial_partitions or spark.conf.get("spark.sql.shuffle.partitions"))


@contextmanager
def cached(rows: DataFrame) -> Iterator[DataFrame]:
    """Cache `rows` for the duration of the block. Lost partitions are recomputed from lineage."""
    rows.persist()
    try:
        yield rows
    finally:
        rows.unpersist()


def run_concurrently(spark: SparkSession, *actions: Callable[[], Any]) -> list:
    """Run independent Spark actions concurrently and return their results in order.

    All actions finish before the first failure is raised, so no write is still running when the caller retries.
    """
    with ThreadPoolExecutor(len(actions)) as pool:
        futures = [
            pool.submit(inheritable_thread_target(spark)(action)) for action in actions
        ]
    return [future.result() for future in futures]
