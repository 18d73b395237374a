"""Incremental file discovery whose cost scales with recent arrivals rather than the input's full history.

Spark's file source lists the entire input on every batch, keeps every file name in memory and skips empty files. Here,
each batch lists only the open arrival folders and anti-joins the listing against a log of claimed files, which is also
partitioned by arrival day. The earliest open day is the stream's high-water mark. The log and the high-water mark are
both stored in the stream's checkpoint folder.

Large backlogs are processed in chunks, oldest first, to bound memory use and the work repeated after a restart.
"""

import json
import re
from abc import ABC, abstractmethod
from collections.abc import Callable, Iterator, Mapping, Sequence
from dataclasses import dataclass
from datetime import date, timedelta
from functools import reduce
from itertools import starmap

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from wattbook.functions.clock import utc_now
from wattbook.schemas import TableSpec
from wattbook.sources import folders
from wattbook.sources.bronze import is_bundle
from wattbook.sources.inputs import read_parquet, table_path, configure_for_table
from wattbook.sources.listing import decode_path, list_arrivals
from wattbook.sources.logs import Days, LogTable
from wattbook.sources.store import Store


@dataclass(frozen=True)
class WatchOptions:
    """Options for when arrival folders close and how often closed folders are rescanned for late files.

    A folder closes once files have been claimed from a folder more than `grace_days` newer. Future-dated folders never
    close others, and files outside arrival folders are always listed. Every `sweep_every`-th batch does a full listing.
    A batch with more than `files_at_once` new files processes them in chunks of that size.
    """

    grace_days: int = 2
    sweep_every: int | None = None
    files_at_once: int = 100_000

    def __post_init__(self) -> None:
        if self.grace_days < 0 or self.sweep_every is not None and self.sweep_every < 1:
            raise ValueError(
                "the days of grace cannot be negative, and sweeps are at least one batch apart"
            )
        if self.files_at_once < 1:
            raise ValueError("a portion holds at least one file")

    def sweeps(self, batch_no: int) -> bool:
        return self.sweep_every is not None and batch_no % self.sweep_every == 0


@dataclass(frozen=True)
class WatchedTables:
    """Input tables whose Parquet files land in arrival folders: `<name>.parquet/YYYY/MM/DD/`.

    `shapes` maps each table to a function that converts its rows to the schema the streaming job expects.
    """

    folder: str
    shapes: Mapping[TableSpec, Callable[[DataFrame], DataFrame]]
    watch: WatchOptions = WatchOptions()


class FileTracker(ABC):
    """Tracks the files a stream has claimed (the `taken` log) and which arrival folders are still open."""

    def __init__(self, file_log: LogTable, grace_days: int):
        self.spark, self.taken = file_log.spark, file_log
        self.grace = timedelta(days=grace_days)
        self._mark = f"{file_log.folder}/_OPEN_FROM"
        self._progress = f"{file_log.folder}/_STORED_UNTIL"

    def open_from(self) -> date | None:
        """Return the earliest open day, or None (all folders open) if the high-water mark is missing or truncated."""
        try:
            return date.fromisoformat(folders.read_text_file(self.spark, self._mark))
        except ValueError:
            return None

    def reopen(self) -> None:
        """Clear the high-water mark so all folders stay open until a batch completes, even across retries."""
        folders.write_text_file(self.spark, self._mark, "")

    def take(self, run_id: str, chunk_size: int) -> Iterator[tuple[str, DataFrame]]:
        """Yield the contents of new files in chunks, each with its own run id.

        Paths are logged under `run_id` before any file is read, so a retry gets the same files. A chunk is committed
        when the next one is requested, and a retry resumes after the last committed chunk.
        """
        claimed_df, file_count, scanned_count = self._claim(run_id)
        if file_count > chunk_size:
            yield from self._portions(claimed_df, run_id, chunk_size)
        elif file_count:
            paths = (
                [
                    path
                    for (path,) in claimed_df.filter(self._is_scanned())
                    .select("path")
                    .collect()
                ]
                if scanned_count
                else []
            )
            yield run_id, self._opened(
                claimed_df.filter(~self._is_scanned()),
                file_count - scanned_count,
                paths,
            )

    def close_old_folders(self) -> None:
        """Advance the high-water mark. Call only after all claimed files have been stored."""
        open_from = self.open_from()
        latest_day = _latest_valid_day(self.taken.days(open_from))
        if latest_day and latest_day - (open_from or date.min) > self.grace:
            folders.write_text_file(
                self.spark, self._mark, (latest_day - self.grace).isoformat()
            )

    def _claim(self, run_id: str) -> tuple[DataFrame, int, int]:
        """Log new files on a run's first attempt, and return its log rows, file count and scanned file count."""
        open_from = self.open_from()
        is_current_run, log_df = F.col("run_id") == run_id, self.taken.rows_of(
            days := self.taken.days(open_from)
        )
        scanned_count_expr = F.count_if(self._is_scanned()).alias("scanned")
        file_count, scanned_count = (
            log_df.filter(is_current_run).agg(F.count("*"), scanned_count_expr).first()
            if days
            else (0, 0)
        )
        if not file_count:
            days_behind = F.greatest(
                F.date_diff(F.lit(_latest_valid_day(days)).cast("date"), "arrived"),
                F.lit(0),
            )
            new_files_df = self._listed(open_from).join(log_df, "path", "left_anti")
            claimed_df = new_files_df.withColumns(
                {"run_id": F.lit(run_id), "days_behind": days_behind}
            )
            stats = self.taken.append(
                self.taken.gathered(claimed_df), scanned_count_expr
            )
            file_count = stats["rows"]
            scanned_count = stats["scanned"]
            log_df = self.taken.rows_of(self.taken.days(open_from))
        return log_df.filter(is_current_run), file_count, scanned_count

    def _portions(
        self, claimed_df: DataFrame, run_id: str, chunk_size: int
    ) -> Iterator[tuple[str, DataFrame]]:
        """Yield chunks ordered by arrival day, then path. Files outside arrival folders sort last."""
        is_scanned = self._is_scanned()
        sort_key = F.concat_ws(" ", F.col("arrived").cast("string"), "path")
        agg_exprs = (
            F.max(sort_key),
            F.count_if(~is_scanned),
            F.collect_list(F.when(is_scanned, F.col("path"))),
        )
        chunk_no, cursor = self._progress_of(run_id)
        while True:
            pending_df = claimed_df.filter(sort_key > cursor)
            last_key, loose_count, paths = (
                pending_df.orderBy(sort_key).limit(chunk_size).agg(*agg_exprs).first()
            )
            if last_key is None:
                return
            chunk_no, cursor = chunk_no + 1, last_key
            yield f"{run_id}-{chunk_no:06d}", self._opened(
                pending_df.filter(~is_scanned & (sort_key <= last_key)),
                loose_count,
                paths,
            )
            folders.write_text_file(
                self.spark, self._progress, json.dumps({run_id: [chunk_no, cursor]})
            )

    def _progress_of(self, run_id: str) -> tuple[int, str]:
        """Return the run's committed chunk count and last sort key. A truncated progress file means no progress."""
        try:
            return tuple(
                json.loads(folders.read_text_file(self.spark, self._progress))[run_id]
            )
        except (ValueError, KeyError):
            return 0, ""

    @abstractmethod
    def _listed(self, open_from: date | None) -> DataFrame:
        """List the files outside closed folders, with columns `path`, `file_name` and `arrived`."""

    @abstractmethod
    def _is_scanned(self) -> Column:
        """Return a predicate matching multi-row files, whose paths must be passed to a Spark reader."""

    @abstractmethod
    def _opened(
        self, loose_files_df: DataFrame, loose_count: int, paths: Sequence[str]
    ) -> DataFrame:
        """Read the `loose_count` files in `loose_files_df` and the scanned files at `paths`."""


class DocumentFileTracker(FileTracker):
    """Tracks documents in a store's landing zone and reads them as `file_name` and `body`."""

    def __init__(self, store: Store, grace_days: int):
        super().__init__(store.taken_files, grace_days)
        self.bronze = store.bronze

    def _listed(self, open_from: date | None) -> DataFrame:
        return self.bronze.landed_files(open_from)

    def _is_scanned(self) -> Column:
        return is_bundle()

    def _opened(
        self, loose_files_df: DataFrame, loose_count: int, paths: Sequence[str]
    ) -> DataFrame:
        return self.bronze.opened(loose_files_df, loose_count, paths)


class TableFileTracker(FileTracker):
    """Tracks and reads the files of watched tables. They share one high-water mark, so their folders close together."""

    def __init__(self, file_log: LogTable, tables: WatchedTables):
        super().__init__(file_log, tables.watch.grace_days)
        self.tables = tables
        self._specs = {f"{table_path('', spec)[1:]}/": spec for spec in tables.shapes}

    def _listed(self, open_from: date | None) -> DataFrame:
        return list_arrivals(
            self.spark, self.tables.folder, list(self._specs), open_from
        )

    def _is_scanned(self) -> Column:
        return F.lit(True)

    def _opened(
        self, loose_files_df: DataFrame, loose_count: int, paths: Sequence[str]
    ) -> DataFrame:
        def read_table(prefix: str, spec: TableSpec) -> DataFrame:
            file_paths = (
                f"{self.tables.folder}/{decode_path(path)}"
                for path in paths
                if path.startswith(prefix)
            )
            return self.tables.shapes[spec](
                read_parquet(
                    configure_for_table(self.spark, spec),
                    spec,
                    *map(_escape_glob, file_paths),
                )
            )

        return reduce(DataFrame.unionByName, starmap(read_table, self._specs.items()))


def get_file_lateness(
    file_log: LogTable, watch: WatchOptions = WatchOptions()
) -> DataFrame:
    """Return every file a stream has claimed, with the run that claimed it and a `late` flag.

    `days_behind` is how far the file's arrival folder lagged the latest one previously claimed from. Past the grace
    period, the folder was already closed and only a full listing could find the file. The maximum `days_behind` is
    therefore the grace period that would have covered every file.
    """
    return file_log.read().withColumn("late", F.col("days_behind") > watch.grace_days)


def _latest_valid_day(days: Days) -> date | None:
    today = utc_now().date()
    return max((day for day in days if day and day <= today), default=None)


def _escape_glob(path: str) -> str:
    """Escape glob characters so Spark readers treat the path literally."""
    return re.sub(r"[\\*?\[\]{}]", r"\\\g<0>", path)
