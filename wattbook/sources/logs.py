"""Append-only log tables, stored as plain Parquet files partitioned by day.

    <log>/log_day=2024-11-02/loose/             uncompacted appended files
    <log>/log_day=2024-11-02/v000000001-<id>/   compacted files, plus any appended after compaction

Each partition is read from one directory: its latest published version, or `loose`. Compaction is therefore atomic per
partition, and a job that requests specific days never lists or opens other partitions. Each log assumes a single
writer at a time.
"""

import math
from collections import defaultdict
from collections.abc import Callable, Collection
from dataclasses import dataclass
from datetime import date

from pyspark.sql import Column, DataFrame, Observation, SparkSession, Window
from pyspark.sql import functions as F

from wattbook.functions.clock import to_utc_date, parse_date_prefix
from wattbook.operators.audit import checksum
from wattbook.schemas import TableSpec
from wattbook.session import get_shuffle_partitions
from wattbook.sources import folders
from wattbook.sources.folders import ConcurrentWriteError, StagedVersion, OwnFolder
from wattbook.sources.inputs import read_parquet

INGEST_STAGES = ("ingest", "ingest_failed")
PACKED_FILE_BYTES = 128 << 20

# None selects the rows with a null partition date.
Days = Collection[date | None]

_UNDATED = "undated"

# File names end in the compression codec, which distinguishes appended files from compacted ones.
_APPENDED, _PACKED = "snappy", "zstd"


def fetch_day() -> Column:
    return parse_date_prefix("fetched_at")


def start_day() -> Column:
    return to_utc_date("started_at")


def run_day() -> Column:
    """Parse the date from a run ID's `YYYYMMDDT` prefix, or null. It is constant per run, regardless of write time."""
    date_digits = F.regexp_extract("run_id", r"\A(\d{8})T", 1)
    return parse_date_prefix(
        F.regexp_replace(date_digits, r"(\d{4})(\d\d)(\d\d)", "$1-$2-$3")
    )


def collect_distinct_days(day: Column) -> Column:
    """Aggregate the distinct days, wrapping each in a struct so that nulls are retained."""
    return F.collect_set(F.struct(day.alias("day"))).alias("days")


def arrival() -> Column:
    return F.col("arrived")


def day_of_writing() -> Column:
    return to_utc_date(F.current_timestamp())


@dataclass(frozen=True)
class CompactionResult:
    """The number of compacted partitions and a log's active file counts before and after compaction."""

    log_name: str
    days_packed: int
    files_before: int
    files_after: int


class LogTable:
    """An append-only table partitioned by `day`, optionally on top of a read-only `base` table."""

    def __init__(
        self,
        spark: SparkSession,
        spec: TableSpec,
        folder: str,
        day: Callable[[], Column],
        base: str | None = None,
    ):
        self.spark = spark
        self.spec = spec
        self.folder = folder
        self.day = day
        self.base = base

    def read(self) -> DataFrame:
        return self._on_base(self.appended())

    def rows_of(self, days: Days) -> DataFrame:
        return self._on_base(
            self.appended(days), self._label().isin(_to_partition_values(days))
        )

    def appended(self, days: Days | None = None) -> DataFrame:
        """Read the appended rows for the given days (default: all), excluding the base table."""
        partition_values = None if days is None else _to_partition_values(days)
        df = self._scan(self.folder, self._folders(partition_values).values())
        return (
            df if days is None else df.filter(F.col("log_day").isin(partition_values))
        ).drop("log_day")

    def days(self, since: date | None = None) -> list[date | None]:
        """List the days that have appended rows, starting at `since`."""
        paths = folders.glob_paths(
            self.spark,
            f"{self.folder}/log_day={folders.date_glob_from(str(since or date.min))}",
        )
        return [
            None if value == _UNDATED else date.fromisoformat(value)
            for value in map(_parse_partition_value, paths)
        ]

    def gathered(self, df: DataFrame) -> DataFrame:
        """Rebalance by day to avoid every task writing a file per partition. Spark splits skewed days."""
        return df.withColumn("log_day", self._label()).hint("rebalance", "log_day")

    def append(self, df: DataFrame, *metrics: Column) -> dict:
        """Append `df` and return the observed `metrics`, along with the row count under the key `rows`.

        Files are written to a staging directory first, so partial output from a killed job cannot get mixed in.
        """
        observation = Observation()
        files_by_partition = defaultdict(list)
        observed_df = df.observe(observation, F.count("*").alias("rows"), *metrics)
        with OwnFolder(self.spark, f"{self.folder}/_appending") as staging_dir:
            output_df = observed_df.select(
                *self.spec.columns, self._label().alias("log_day")
            )
            output_df.write.partitionBy("log_day").parquet(
                staging_dir.path, compression=_APPENDED
            )
            for file in folders.glob_paths(
                self.spark, f"{staging_dir.path}/log_day=*/*.parquet"
            ):
                files_by_partition[_parse_partition_value(file)].append(file)
            active_dirs = self._folders(files_by_partition)
            for day, files in files_by_partition.items():
                folders.move_into(
                    self.spark,
                    files,
                    active_dirs.get(day, f"{self.folder}/log_day={day}/loose"),
                )
        return observation.get

    def append_new(
        self,
        df: DataFrame,
        since: date | None = None,
        existing_filter: Column | None = None,
    ) -> dict:
        """Append the rows whose keys are not yet stored, so a retry adds only what an interrupted write missed.

        `df` must have unique keys. `since` and `existing_filter` restrict the lookup to stored rows that could
        conflict, which keeps the scan small for a small batch.
        """
        existing_df = self._on_base(self.appended(since and self.days(since)))
        candidates_df = (
            existing_df
            if existing_filter is None
            else existing_df.filter(existing_filter)
        )
        return self.append(df.join(candidates_df, list(self.spec.key), "left_anti"))

    def compact(
        self, cutoff_date: date, target_file_bytes: int = PACKED_FILE_BYTES
    ) -> CompactionResult:
        """Compact the partitions before `cutoff_date`, as well as the undated partition.

        Each is rewritten to at most one file per `target_file_bytes` of its current size. A partition is skipped if it
        has a single file or no appends since its last compaction. The output is read back and published only if its
        checksum matches the original.
        """
        active_dirs = self._folders()
        old_counts = {day: self._files_in(path) for day, path in active_dirs.items()}
        closed_days = (
            day
            for day in active_dirs
            if day == _UNDATED or day < cutoff_date.isoformat()
        )
        to_compact = {
            day: active_dirs[day] for day in closed_days if old_counts[day] > 1
        }
        to_compact = {
            day: path
            for day, path in to_compact.items()
            if self._files_in(path, _APPENDED)
        }
        if to_compact:
            with OwnFolder(self.spark, f"{self.folder}/_packing") as staging_dir:
                self._pack(to_compact, staging_dir.path, target_file_bytes)
                for day, path in to_compact.items():
                    if self._files_in(path) != old_counts[day]:
                        raise ConcurrentWriteError(
                            f"rows were added to {path} while it was being packed"
                        )
                    staged = StagedVersion(self.spark, f"{self.folder}/log_day={day}")
                    folders.move(
                        self.spark, f"{staging_dir.path}/log_day={day}", staged.path
                    )
                    staged.publish()
        new_counts = old_counts | {
            day: self._files_in(path) for day, path in self._folders(to_compact).items()
        }
        return CompactionResult(
            self.spec.name,
            len(to_compact),
            sum(old_counts.values()),
            sum(new_counts.values()),
        )

    def superseded(self) -> list[str]:
        """List the directories superseded by compaction, for retention rules to expire."""
        active_dirs = self._folders()
        paths = folders.glob_paths(self.spark, f"{self.folder}/log_day=*/*")
        return [
            path
            for path in paths
            if path < active_dirs.get(_parse_partition_value(path), "")
        ]

    def _pack(
        self, days: dict[str, str], output_path: str, target_file_bytes: int
    ) -> None:
        """Write and verify compacted files. Each day is hash-partitioned by key to spread large days across tasks."""
        size_ratios = {
            day: folders.size(self.spark, path) / target_file_bytes
            for day, path in days.items()
        }
        file_counts = F.str_to_map(
            F.lit(
                ",".join(
                    f"{day}:{math.ceil(ratio)}" for day, ratio in size_ratios.items()
                )
            )
        )
        bucket_id = F.pmod(
            F.xxhash64(*self.spec.key), file_counts[F.col("log_day")].cast("long")
        ) + F.hash("log_day")
        num_partitions = max(
            math.ceil(sum(size_ratios.values())),
            min(len(days), get_shuffle_partitions(self.spark)),
        )
        df = self._scan(self.folder, days.values())
        repartitioned_df = df.repartitionById(
            num_partitions, F.pmod(bucket_id, num_partitions).cast("int")
        )
        sorted_df = repartitioned_df.sortWithinPartitions("log_day", *self.spec.key)
        sorted_df.write.partitionBy("log_day").parquet(output_path, compression=_PACKED)
        old_checksum, new_checksum = (
            checksum(df)
            .union(checksum(self._scan(output_path, [output_path])))
            .collect()
        )
        if old_checksum != new_checksum:
            raise RuntimeError(
                f"the packed rows of {self.folder} differ from the stored ones, which stay"
            )

    def _on_base(
        self, appended_df: DataFrame, wanted: Column | None = None
    ) -> DataFrame:
        if self.base is None:
            return appended_df
        base_df = read_parquet(self.spark, self.spec, self.base)
        return (base_df if wanted is None else base_df.filter(wanted)).union(
            appended_df
        )

    def _label(self) -> Column:
        return F.coalesce(self.day().cast("string"), F.lit(_UNDATED))

    def _scan(self, root: str, paths: Collection[str]) -> DataFrame:
        return read_parquet(
            self.spark, self.spec.with_columns(log_day="string"), *paths, basePath=root
        )

    def _files_in(self, path: str, codec: str = "") -> int:
        return folders.count(self.spark, f"{path}/*{codec}.parquet")

    def _folders(self, labels: Collection[str] | None = None) -> dict[str, str]:
        """Map the given partition values (default: all) to their active directories, omitting any without one."""
        labels, subdirs = ["*"] if labels is None else labels, (
            "loose",
            f"v*/{folders.PUBLISHED}",
        )
        patterns = ",".join(
            f"log_day={day}/{subdir}" for day in labels for subdir in subdirs
        )
        paths = (
            folders.glob_paths(self.spark, f"{self.folder}/{{{patterns}}}")
            if patterns
            else []
        )
        return {
            _parse_partition_value(path): path.removesuffix(f"/{folders.PUBLISHED}")
            for path in paths
        }


class Ledger(LogTable):
    """The run log. A run's pages may be ingested in several passes; its latest ingest row supersedes the others."""

    def read(self, since: date | None = None) -> DataFrame:
        """Read the log. `since` prunes earlier partitions, which hold no rows of runs that started later."""
        if not folders.exists(self.spark, self.folder):
            return super().read()
        appended_df = self.appended(since and self.days(since))
        is_ingest = F.col("stage").isin(*INGEST_STAGES)
        latest_first = [F.desc("started_at"), F.desc("api_calls")]
        row_num = F.row_number().over(
            Window.partitionBy("run_id").orderBy(*latest_first)
        )
        latest_df = (
            appended_df.filter(is_ingest)
            .withColumn("place", row_num)
            .filter("place = 1")
            .drop("place")
        )
        updated_runs_df = latest_df.select(F.col("run_id").alias("restated"))
        join_condition = is_ingest & (F.col("run_id") == F.col("restated"))
        unchanged_df = self._on_base(appended_df).join(
            updated_runs_df, join_condition, "left_anti"
        )
        return unchanged_df.unionByName(latest_df)


def _to_partition_values(days: Days) -> list[str]:
    return sorted(_UNDATED if day is None else day.isoformat() for day in days)


def _parse_partition_value(path: str) -> str:
    return path.rpartition("log_day=")[2].partition("/")[0]
