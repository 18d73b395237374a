"""The bronze landing zone, which retains raw source data so that every table can be rebuilt.

files/    loose documents written by a fetcher, one per `.json` or `.json.gz` file, ideally in arrival folders
archive/  compacted loose documents, many per Parquet file
pages/    documents landed by the ingest job, many per gzipped JSON Lines *bundle*, by arrival and fetch date
rows/     raw rows landed by feed loads, as Parquet, partitioned by run and window
"""

import gzip
import math
import zlib
from collections.abc import Iterator, Sequence
from datetime import date
from functools import reduce
from itertools import product
from urllib.parse import quote

import pyarrow as pa
from pyspark.sql import Column, DataFrame, Observation, SparkSession
from pyspark.sql import functions as F

from wattbook.functions.clock import parse_date_prefix, utc_now
from wattbook.operators.documents import is_document
from wattbook.schemas import API_PAGES, BRONZE_FILES, DATASETS, Dataset
from wattbook.session import get_shuffle_partitions
from wattbook.sources import folders
from wattbook.sources.folders import StagedVersion
from wattbook.sources.inputs import empty_dataframe, read_parquet, configure_for_table
from wattbook.sources.listing import (
    Storage,
    arrival_folder,
    arrow_uri,
    decode_path,
    list_arrivals,
    list_files,
)

BUNDLE_SCHEMA = "file_name string, run_id string, page_no int, key_removed boolean, body string, dataset string"
ROWS_SCHEMA = (
    "row_id long, fetched_at string, period string, respondent string, respondent_name string, kind string, "
    "value string, value_units string, dataset string, window_label string"
)
_LOADED_MARKER = "_LOADED"

# Documents decompress to about 30 times their size, so limit how many are held in memory as text.
_DECODE_BATCH_SIZE = 16

# Each task sorts all its documents' records to deduplicate revisions, and one document can hold thousands of records.
FILES_PER_TASK = 1000


def read_listed_files(
    files_df: DataFrame, folder: str, file_count: int | None = None
) -> DataFrame:
    """Read the files found by `list_files` into `file_name` and `body`. The body is null if it cannot be decoded.

    Only the paths are shuffled, into at most `file_count` partitions if the count is known. Files are decompressed
    here because Spark's text reader can only fail on or skip a corrupt gzip file, and skipping also hides transient
    I/O errors that should be retried.
    """
    spark = files_df.sparkSession
    uri = arrow_uri(spark, folder)
    num_tasks = max(
        get_shuffle_partitions(spark), spark.sparkContext.defaultParallelism
    )

    def decode_body(path: str, content: bytes) -> str | None:
        try:
            return (
                gzip.decompress(content) if path.endswith(".gz") else content
            ).decode("utf-8")
        except (OSError, EOFError, zlib.error, UnicodeDecodeError):
            return None

    def read_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        storage = Storage(uri)
        for batch in batches:
            for start in range(0, batch.num_rows, _DECODE_BATCH_SIZE):
                files = batch.slice(start, _DECODE_BATCH_SIZE)
                bodies = [
                    decode_body(path, storage.read(path))
                    for path in files["path"].to_pylist()
                ]
                yield pa.record_batch(
                    {
                        "file_name": files["file_name"],
                        "body": pa.array(bodies, pa.string()),
                    }
                )

    if file_count:
        num_tasks = max(
            min(num_tasks, file_count), math.ceil(file_count / FILES_PER_TASK)
        )
    repartitioned_df = files_df.select("path", "file_name").repartition(
        num_tasks, "path"
    )
    return repartitioned_df.mapInArrow(read_partition, BRONZE_FILES.schema)


def read_document_files(
    spark: SparkSession, folder: str, skip: DataFrame | None = None
) -> DataFrame:
    """Read all documents in a folder, including corrupt and empty ones. Return no rows if the folder is missing.

    Non-document files and files whose `file_name` is in `skip` are not opened.
    """
    files_df = list_files(spark, folder).filter(is_document())
    return read_listed_files(
        files_df if skip is None else files_df.join(skip, "file_name", "left_anti"),
        folder,
    )


def is_bundle() -> Column:
    """Return a predicate on `Bronze.landed_files` that matches page bundles written by the ingest job."""
    return F.col("path").startswith("pages/")


def _fetch_day() -> Column:
    return F.coalesce(parse_date_prefix("fetched_at").cast("string"), F.lit("undated"))


class Archive:
    """Compacted documents, stored with their original file names. Appends are atomic."""

    def __init__(self, spark: SparkSession, folder: str):
        self.spark, self.folder = spark, folder

    def documents(self) -> DataFrame:
        """Return each document's `file_name` and `body`. Names can be read without decompressing the bodies."""
        versions = folders.list_published_versions(self.spark, self.folder)
        return read_parquet(
            configure_for_table(self.spark, BRONZE_FILES) if versions else self.spark,
            BRONZE_FILES,
            *versions,
        )

    def add(self, documents_df: DataFrame) -> int:
        """Append documents in evenly sized files and return the number of documents written."""
        staged = StagedVersion(self.spark, self.folder)
        observation = Observation()
        observed_df = documents_df.hint("rebalance").observe(
            observation, F.count("*").alias("documents")
        )
        observed_df.write.parquet(staged.path, compression="zstd")
        if document_count := observation.get["documents"]:
            staged.publish()
        else:
            staged.discard()
        return document_count


class Bronze:
    """An append-only landing zone."""

    def __init__(self, spark: SparkSession, root: str):
        self.spark, self.root = spark, root
        self.files_folder = f"{root}/files"
        self.pages_folder = f"{root}/pages"
        self.rows_folder = f"{root}/rows"
        self.archive = Archive(spark, f"{root}/archive")

    def documents(self) -> DataFrame:
        """Return `file_name` and `body` for all loose, archived and bundled documents.

        Loose files that are already in the archive are skipped.
        """
        archived_df = self.archive.documents()
        loose_df = read_document_files(self.spark, self.files_folder, skip=archived_df)
        return loose_df.unionByName(archived_df).unionByName(
            self.pages().select(BRONZE_FILES.columns)
        )

    def landed_files(self, open_from: date | None = None) -> DataFrame:
        """List loose documents and bundles with their `path`, `file_name` and `arrived` date, if the path has one.

        Arrival folders dated before `open_from` are skipped.
        """
        return list_arrivals(
            self.spark, self.root, ("files/", "pages/"), open_from
        ).filter(is_bundle() | is_document())

    def opened(
        self, loose_df: DataFrame, loose_count: int, bundle_paths: Sequence[str]
    ) -> DataFrame:
        """Read documents from a subset of `landed_files`: the `loose_count` files in `loose_df` and `bundle_paths`."""
        dfs = (
            [read_listed_files(loose_df, self.root, loose_count)] if loose_count else []
        )
        if bundle_paths or not dfs:
            dfs.append(
                self._bundles(
                    [f"{self.root}/{decode_path(path)}" for path in bundle_paths]
                )[BRONZE_FILES.columns]
            )
        return reduce(DataFrame.union, dfs)

    def pages(self) -> DataFrame:
        return self._bundles(folders.glob_paths(self.spark, self.pages_folder))

    def not_landed(self, pages_df: DataFrame) -> DataFrame:
        """Return the pages not yet landed under any window label. Only matching `fetch_day` partitions are scanned."""
        if not folders.exists(self.spark, self.pages_folder):
            return pages_df
        days = ",".join(pages_df.agg(F.collect_set(_fetch_day())).first()[0])
        landed_df = self._bundles(
            folders.glob_paths(
                self.spark, f"{self.pages_folder}/*/*/*/fetch_day={{{days}}}"
            )
        )
        return pages_df.join(landed_df, list(API_PAGES.key), "left_anti")

    def land_pages(self, documents_df: DataFrame) -> None:
        """Append documents to today's arrival folder, partitioned by fetch date."""
        arrival_path = f"{self.pages_folder}/{arrival_folder(utc_now().date())}"
        output_df = documents_df.withColumn("fetch_day", _fetch_day()).drop(
            "fetched_at"
        )
        output_df.write.mode("append").partitionBy("fetch_day").json(
            arrival_path, compression="gzip"
        )

    def land_rows(self, df: DataFrame, run_id: str) -> str:
        """Write a run's raw rows, partitioned by window label, and return their folder. Idempotent per `run_id`."""
        folder = f"{self.rows_folder}/run-{quote(run_id, safe='')}"
        if not folders.list_published_versions(self.spark, folder):
            staged = StagedVersion(self.spark, folder)
            df.withColumn("window", F.col("window_label")).write.partitionBy(
                "window"
            ).parquet(staged.path)
            staged.publish()
        return folders.list_published_versions(self.spark, folder)[-1]

    def landings(self) -> list[str]:
        return folders.list_published_versions(self.spark, f"{self.rows_folder}/*")

    def pending_landings(
        self, datasets: Sequence[Dataset] = DATASETS, window_label: str | None = None
    ) -> list[str]:
        """List landings not yet merged into all of the datasets' tables, optionally filtered by window label."""
        loaded_by_dataset = (
            folders.list_folders_with_marker(
                self.spark,
                f"{self.rows_folder}/*/v*",
                f"{_LOADED_MARKER}-{dataset.name}",
            )
            for dataset in datasets
        )
        loaded = set.intersection(*map(set, loaded_by_dataset))
        pending = [landing for landing in self.landings() if landing not in loaded]
        if window_label is None:
            return pending
        return [
            landing
            for landing in pending
            if folders.exists(self.spark, f"{landing}/window={window_label}")
        ]

    def mark_loaded(
        self, landings: list[str], datasets: Sequence[Dataset] = DATASETS
    ) -> None:
        for landing, dataset in product(landings, datasets):
            folders.mark(self.spark, landing, f"{_LOADED_MARKER}-{dataset.name}")

    def rows(self, landings: list[str]) -> DataFrame:
        if not landings:
            return empty_dataframe(self.spark, ROWS_SCHEMA)
        return self.spark.read.schema(ROWS_SCHEMA).parquet(
            *landings, recursiveFileLookup=True
        )

    def _bundles(self, paths: list[str]) -> DataFrame:
        if not paths:
            return empty_dataframe(self.spark, BUNDLE_SCHEMA)
        return self.spark.read.schema(BUNDLE_SCHEMA).json(
            paths, recursiveFileLookup=True
        )
