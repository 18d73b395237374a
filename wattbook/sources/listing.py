"""Distributed file listing as a DataFrame of paths, which can be filtered and joined before any file is opened.

Spark's file sources hold the entire listing in memory, skip empty files and cannot prune files with a join. This module
paginates the top-level listing and distributes its subfolders across tasks. Paths are relative and percent-encoded.

Subfolders named `YYYY/MM/DD` are *arrival folders*: they partition files by arrival date, so old ones can be pruned.
"""

import os
import re
import sys
from collections.abc import Callable, Iterable, Iterator, Sequence
from datetime import date
from itertools import batched
from urllib.parse import quote, unquote

import pyarrow as pa
from pyarrow import fs
from pyspark import cloudpickle
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from wattbook.functions.clock import parse_date_prefix
from wattbook.sources import folders
from wattbook.sources.inputs import empty_dataframe
from wattbook.sources.scratch import scratch_folder

PAGE_NAMES = 20_000

_PATHS = "path string"
_YEAR_OR_MONTH = re.compile(r"[0-9]{4}/([0-9]{2}/)?")
_CALENDAR = re.compile(r"[0-9]{4}/([0-9]{2}/){0,2}")

# Maps Hadoop URI schemes to their Arrow equivalents where they differ.
_ARROW_SCHEMES = {"s3a": "s3", "s3n": "s3"}

# A function that lists a folder's entry names, with a trailing slash on subfolders.
ListDirFn = Callable[[str], Iterable[str]]

# Pickle this module by value so that executors do not need the package installed.
cloudpickle.register_pickle_by_value(sys.modules[__name__])


class Storage:
    """Executor-side access to a folder, identified by its `arrow_uri`."""

    def __init__(self, uri: str):
        self._file_system, self._root = fs.FileSystem.from_uri(uri)
        self._mounted = is_mounted(uri)

    def names(self, folder: str) -> Iterator[str]:
        path = f"{self._root}/{folder}".rstrip("/")
        if not self._mounted:
            for info in self._file_system.get_file_info(
                fs.FileSelector(path, allow_not_found=True)
            ):
                yield info.base_name + "/" * (not info.is_file)
        elif os.path.exists(path):
            with os.scandir(path) as entries:
                yield from (entry.name + "/" * entry.is_dir() for entry in entries)

    def read(self, path: str) -> bytes:
        """Read a listed file as bytes."""
        path = f"{self._root}/{decode_path(path)}"
        with (
            open(path, "rb")
            if self._mounted
            else self._file_system.open_input_file(path)
        ) as file:
            return file.read()


def arrow_uri(spark: SparkSession, folder: str) -> str:
    """Convert a folder path to an Arrow file system URI."""
    scheme, _, location = folders.qualify_path(spark, folder).partition(":")
    return f"{_ARROW_SCHEMES.get(scheme, scheme)}://{quote(location.removeprefix('//'), safe='/:@')}"


def is_mounted(uri: str) -> bool:
    return uri.startswith("file:")


def decode_path(path: str) -> str:
    return unquote(path, errors="surrogateescape")


def arrival_folder(day: date) -> str:
    return day.isoformat().replace("-", "/")


def arrival_day(path: Column) -> Column:
    """Parse the arrival date from a path's `YYYY/MM/DD/` prefix, or return null if there is none."""
    return parse_date_prefix(
        F.translate(F.regexp_extract(path, r"^\d{4}/\d\d/\d\d/", 0), "/", "-")
    )


def list_files(
    spark: SparkSession,
    folder: str,
    tops: Sequence[str] = ("",),
    open_from: date | None = None,
) -> DataFrame:
    """Recursively list each file's `path` and `file_name` under a folder, or under its subfolders `tops`.

    `tops` holds relative prefixes such as `files/`. Arrival folders dated before `open_from` are pruned. As in Spark,
    names that start with `_` or `.` are skipped. The result is empty if the folder is missing.
    """
    uri = arrow_uri(spark, folder)

    def list_entries(_: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        return _to_record_batches(_list_top_level(Storage(uri).names, tops, open_from))

    def walk_entries(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        names = Storage(uri).names
        return _to_record_batches(
            file
            for batch in batches
            for path in batch["path"].to_pylist()
            for file in _walk_files(names, path)
        )

    if is_mounted(uri):
        entries_df = spark.range(1, numPartitions=1).mapInArrow(list_entries, _PATHS)
    else:
        # Use the Hadoop client because Arrow cannot paginate a remote listing.
        entries_df = _spill_paths(
            spark,
            _list_top_level(
                lambda path: folders.names(spark, f"{folder}/{path}"), tops, open_from
            ),
        )
    paths_df = entries_df.repartition(
        spark.sparkContext.defaultParallelism, "path"
    ).mapInArrow(walk_entries, _PATHS)
    return paths_df.withColumn(
        "file_name", F.url_decode(F.substring_index("path", "/", -1))
    )


def list_arrivals(
    spark: SparkSession, folder: str, tops: Sequence[str], open_from: date | None = None
) -> DataFrame:
    """List files under the direct subfolders `tops`, adding an `arrived` date that is null outside arrival folders."""
    relative_path = F.substr("path", F.instr("path", "/") + 1)
    return list_files(spark, folder, tops, open_from).withColumn(
        "arrived", arrival_day(relative_path)
    )


def _list_visible_names(names: ListDirFn, folder: str) -> Iterator[str]:
    return (
        quote(name, errors="surrogateescape")
        for name in names(decode_path(folder))
        if name[0] not in "_."
    )


def _list_top_level(
    names: ListDirFn, tops: Sequence[str], open_from: date | None
) -> Iterator[str]:
    """Yield the top-level files and subfolders to distribute across tasks.

    Year folders are expanded into their daily arrival folders, skipping those dated before `open_from`.
    """
    cutoff_folder = arrival_folder(open_from) if open_from else ""
    for prefix in tops:
        pending = [""]
        while pending:
            folder = pending.pop()
            for path in map(
                folder.__add__, _list_visible_names(names, prefix + folder)
            ):
                if _CALENDAR.fullmatch(path) and path < cutoff_folder[: len(path)]:
                    continue
                if _YEAR_OR_MONTH.fullmatch(path):
                    pending.append(path)
                else:
                    yield prefix + path


def _walk_files(names: ListDirFn, path: str) -> Iterator[str]:
    if path.endswith("/"):
        for name in _list_visible_names(names, path):
            yield from _walk_files(names, path + name)
    else:
        yield path


def _to_record_batches(paths: Iterable[str]) -> Iterator[pa.RecordBatch]:
    return (
        pa.record_batch({"path": pa.array(batch, pa.string())})
        for batch in batched(paths, PAGE_NAMES)
    )


def _spill_paths(spark: SparkSession, paths: Iterable[str]) -> DataFrame:
    """Build a DataFrame of paths, spilling full batches to shared scratch storage to keep only one in memory."""
    spill_path = scratch_folder(spark, "listing")
    remainder_df = empty_dataframe(spark, _PATHS)
    for batch in _to_record_batches(paths):
        batch_df = spark.createDataFrame(pa.table(batch)).coalesce(1)
        if len(batch) < PAGE_NAMES:
            remainder_df = batch_df
        else:
            batch_df.write.mode("append").parquet(spill_path)
    return (
        remainder_df.union(spark.read.schema(_PATHS).parquet(spill_path))
        if folders.exists(spark, spill_path)
        else remainder_df
    )
