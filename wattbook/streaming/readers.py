"""Streaming readers for input folders. Each new file is read once, regardless of its modification time."""

from collections.abc import Sequence
from functools import partial, reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import DataStreamReader

from wattbook.schemas import API_PAGES, DATASETS, Dataset, TableSpec
from wattbook.session import limit_listing_parallelism
from wattbook.sources.inputs import table_path, configure_for_table, wire_rows
from wattbook.streaming.arrivals import WatchOptions, WatchedTables

# By default Spark ignores files over a week older than the newest file, which would skip a restored backlog.
_MAX_FILE_AGE = "36500d"


def read_table_stream(
    spark: SparkSession,
    spec: TableSpec,
    folder: str,
    files_per_batch: int | None = None,
) -> DataFrame:
    """Read a folder of Parquet files as a stream, using the table's schema."""
    return (
        _stream_reader(configure_for_table(spark, spec), files_per_batch)
        .schema(spec.schema)
        .parquet(str(folder))
    )


def read_feed_stream(
    spark: SparkSession,
    dataset: Dataset,
    folder: str,
    files_per_batch: int | None = None,
) -> DataFrame:
    """Read a dataset's raw feed rows as a stream."""
    return wire_rows(
        read_table_stream(spark, dataset.feed, folder, files_per_batch), dataset
    )


def read_input_feeds_stream(
    spark: SparkSession, folder: str, datasets: Sequence[Dataset] = DATASETS
) -> DataFrame:
    """Union an input folder's feeds into one stream of raw rows. Each feed table is a folder that receives new files."""
    feed_dfs = (
        read_feed_stream(spark, dataset, table_path(folder, dataset.feed))
        for dataset in datasets
    )
    return reduce(DataFrame.unionByName, feed_dfs)


def watched_feeds(
    folder: str,
    datasets: Sequence[Dataset] = DATASETS,
    watch: WatchOptions = WatchOptions(),
) -> WatchedTables:
    """Return a source like `read_input_feeds_stream` that lists only the open arrival folders on each batch."""
    return WatchedTables(
        str(folder),
        {dataset.feed: partial(wire_rows, dataset=dataset) for dataset in datasets},
        watch,
    )


def watched_pages(folder: str, watch: WatchOptions = WatchOptions()) -> WatchedTables:
    """Return a source for an input folder's fetched API pages, discovered by listing arrival folders."""
    return WatchedTables(str(folder), {API_PAGES: lambda df: df}, watch)


def read_trigger_stream(spark: SparkSession) -> DataFrame:
    """Return a stream that emits one row per trigger, to drive queries that poll for their own input."""
    return (
        spark.readStream.format("rate-micro-batch")
        .options(rowsPerBatch=1, numPartitions=1)
        .load()
    )


def _stream_reader(
    spark: SparkSession, files_per_batch: int | None
) -> DataStreamReader:
    reader = limit_listing_parallelism(spark).readStream.option(
        "maxFileAge", _MAX_FILE_AGE
    )
    return (
        reader
        if files_per_batch is None
        else reader.option("maxFilesPerTrigger", files_per_batch)
    )
