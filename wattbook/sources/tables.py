"""Versioned Parquet tables that support overwrites and upserts. Each assumes a single writer at a time.

There is no transaction log. Jobs get what they need to know about earlier writes from metadata columns in the rows.
"""

from collections import Counter
from collections.abc import Collection, Sequence
from dataclasses import dataclass
from functools import cached_property, reduce
from itertools import groupby

from pyspark.sql import Column, DataFrame, Observation, SparkSession, Window
from pyspark.sql import functions as F

from wattbook.functions.clock import (
    to_utc_date,
    month_key,
    timestamp_to_month_key,
    shift_hours,
)
from wattbook.functions.tally import to_month_counter, month_counts_agg
from wattbook.operators.revisions import in_shards, sharded_key_window
from wattbook.operators.sieve import changed_days_prefilter
from wattbook.schemas import TableSpec
from wattbook.sources import folders
from wattbook.sources.folders import StagedVersion
from wattbook.sources.inputs import read_parquet, with_defaults

WHOLE, MONTHS, PATCH = "-whole", "", "-patch"

# A month is compacted once it exceeds this many patches, or once their total size exceeds both this many bytes and this
# fraction of the month's size. This bounds both read and write amplification.
MOST_PATCHES = 16
SMALL_PATCH_BYTES = 8 << 20
MOST_PATCHED_SHARE = 0.2

# Spark chooses broadcast joins by file size, but keys take about 40 times as much space in memory. Only let it consider
# a broadcast when the patches total at most this many bytes.
BROADCAST_PATCH_BYTES = 2 << 20

# Lineage stored with each row: the batch that wrote it, the last batch that changed its value, and the run that wrote
# it. Each write to a table is a batch, numbered from 1. Base table rows belong to batch 0.
LINEAGE = {"batch_no": "long", "revalued_in": "long", "run_id": "string"}

# Layer directories by month, oldest first. None represents the base table's rows for that month.
Layers = dict[int, list[str | None]]


@dataclass(frozen=True)
class ChangeSet:
    """The `hours` per region with inserted keys or updated values, if any, and the months they affect.

    `months` covers each changed hour and the hour after it. `hours` has one entry per changed row, and `count` is the
    number of entries. It is fully scanned only on first access to `months` or `count`.
    """

    hours: DataFrame | None = None

    @property
    def months(self) -> frozenset[int]:
        return self._measured[0]

    @property
    def count(self) -> int:
        return self._measured[1]

    def is_empty(self) -> bool:
        """Return whether there are no changes, stopping the scan at the first changed row."""
        return self.hours is None or self.hours.isEmpty()

    @cached_property
    def _measured(self) -> tuple[frozenset[int], int]:
        if self.hours is None:
            return frozenset(), 0
        month_sets = (
            F.collect_set(timestamp_to_month_key(shift_hours("period_utc", offset)))
            for offset in (0, 1)
        )
        count, *months = self.hours.agg(F.count("*"), *month_sets).first()
        return frozenset().union(*months), count


class SnapshotTable:
    """A table that is atomically overwritten on every write."""

    def __init__(self, spark: SparkSession, spec: TableSpec, folder: str):
        self.spark = spark
        self.spec = spec
        self.folder = folder

    def read(self) -> DataFrame:
        return read_parquet(
            self.spark,
            self.spec,
            *folders.list_published_versions(self.spark, self.folder)[-1:],
        )

    def replace(self, df: DataFrame) -> None:
        staged = StagedVersion(self.spark, self.folder)
        df.select(self.spec.columns).write.parquet(staged.path)
        staged.publish()

    def superseded(self) -> list[str]:
        return folders.list_published_versions(self.spark, self.folder)[:-1]


class MonthlyTable:
    """A merge-on-read table partitioned as `<version>/month=YYYYMM`.

    A version holds the full table, full months, or a *patch* of inserted and updated rows only. Reading a month merges
    its latest full snapshot with any later patches. Writes are atomic, so an interrupted job leaves the table
    unchanged, and a DataFrame that was read earlier still returns the same rows. A table can build on a read-only
    `base`, which is never copied or modified.
    """

    def __init__(
        self, spark: SparkSession, spec: TableSpec, folder: str, base: str | None = None
    ):
        self.spark = spark
        self.spec = spec
        self.folder = folder
        self.base = base
        self._row_counts: dict[tuple[str | None, int], int] = {}

    @property
    def day(self) -> Column:
        return (
            to_utc_date("period_utc")
            if "period_utc" in self.spec.key
            else F.col("day_utc")
        )

    @property
    def month(self) -> Column:
        return month_key(self.day)

    def versions(self) -> list[str]:
        """List the published version names, oldest first, which is also their lexicographic order."""
        return [
            path.rpartition("/")[2]
            for path in folders.list_published_versions(self.spark, self.folder)
        ]

    def last_batch(self, kind: str = "") -> int:
        """Return the latest batch number, optionally restricted to one kind of write."""
        return max(
            (_parse_batch_no(name) for name in self.versions() if name.endswith(kind)),
            default=0,
        )

    def read(self, months: Collection[int] | None = None) -> DataFrame:
        """Read the current rows for the given months (default: all), without listing files in other partitions."""
        return with_defaults(self.read_as_stored(months), self.spec)

    def read_as_stored(self, months: Collection[int] | None = None) -> DataFrame:
        """Like `read`, but leave nulls in columns that were added after a row was written."""
        return self._rows(months).drop(*LINEAGE)

    def read_with_lineage(self, months: Collection[int] | None = None) -> DataFrame:
        """Like `read`, plus the LINEAGE columns. Rewriting rows with their lineage does not invalidate derived data."""
        return self._filled(self._rows(months))

    def read_all_layers(self, months: Collection[int]) -> DataFrame:
        """Like `read_with_lineage`, but without deduplication. A key's current row is the one from its latest batch."""
        return self._filled(self._scan_layers(self.layers_of(months)).drop("version"))

    def layers_of(self, months: Collection[int]) -> Layers:
        """Return the layers of each given month, including months that were never written."""
        versions = self._current_versions()
        layers = self._layers(versions)
        default_layers = [None] if self._shows_base(versions) else []
        return {month: layers.get(month, default_layers) for month in months}

    def rows_in(self, layers: Layers) -> Counter[int]:
        """Count the rows in `layers` per month, for sizing shuffles.

        Layers are immutable, so each count is cached, either when this instance writes the layer or on first request.
        """

        def to_key(month: int, path: str | None) -> tuple[str | None, int]:
            return path and _parse_version(path), month

        cache = self._row_counts
        uncached = {
            month: [p for p in paths if to_key(month, p) not in cache]
            for month, paths in layers.items()
        }
        if any(uncached.values()):
            counts = (
                self._scan_layers(uncached)
                .groupBy("version", self.month)
                .count()
                .collect()
            )
            cache |= {
                to_key(month, path): 0 for month in uncached for path in uncached[month]
            }
            cache |= {
                (version, month): row_count for version, month, row_count in counts
            }
        return Counter(
            {
                month: sum(cache[to_key(month, path)] for path in paths)
                for month, paths in layers.items()
            }
        )

    def revalued_since(self, batch_no: int) -> DataFrame:
        """Return `region` and `period_utc` for inserts and value changes after `batch_no`, skipping older files."""
        newer_paths = self._month_folders(
            {name for name in self.versions() if _parse_batch_no(name) > batch_no}
        )
        return (
            self._scan(*newer_paths)
            .filter(F.col("revalued_in") > batch_no)
            .select("region", "period_utc")
        )

    def stage(
        self, df: DataFrame, kind: str = MONTHS, extra_cols: Collection[str] = ()
    ) -> tuple[StagedVersion, int]:
        """Write the table columns and `extra_cols` of `df` to an unpublished version. Return it and its row count.

        Missing or null lineage values default to this batch's. Each task writes one file per month that it holds.
        """
        staged = StagedVersion(self.spark, self.folder, kind)
        observation = Observation()
        input_cols = df.columns
        defaults = {
            "batch_no": f"{staged.number}L",
            "revalued_in": f"{staged.number}L",
            "run_id": "string(NULL)",
        }
        lineage = [
            f"coalesce({c if c in input_cols else 'NULL'}, {value}) AS {c}"
            for c, value in defaults.items()
        ]
        output_df = df.withColumn("month", self.month).selectExpr(
            *self.spec.columns, *lineage, *extra_cols, "month"
        )
        metrics = F.count("*").alias("rows"), month_counts_agg(F.col("month")).alias(
            "months"
        )
        output_df.observe(observation, *metrics).write.partitionBy("month").parquet(
            staged.path
        )
        for month, count in to_month_counter(observation.get["months"]).items():
            self._row_counts[staged.path.rpartition("/")[2], month] = count
        return staged, observation.get["rows"]

    def replace(self, df: DataFrame) -> int:
        """Overwrite the whole table with `df` and return the number of rows written."""
        return self._write(df, WHOLE)

    def replace_months(self, df: DataFrame) -> int:
        """Overwrite the months present in `df` and return the row count. `df` must include all their existing keys."""
        return self._write(df, MONTHS)

    def fold(self, everything: bool = False) -> list[int]:
        """Compact and return the months that exceed the patch thresholds, or all patched months if `everything`."""

        def needs_compaction(snapshot_path: str | None, *patch_paths: str) -> bool:
            patch_bytes = sum(folders.size(self.spark, path) for path in patch_paths)
            if len(patch_paths) > MOST_PATCHES or patch_bytes <= SMALL_PATCH_BYTES:
                return len(patch_paths) > MOST_PATCHES
            return (
                snapshot_path is None
                or patch_bytes
                > MOST_PATCHED_SHARE * folders.size(self.spark, snapshot_path)
            )

        layers = self._layers(self._current_versions())
        months = sorted(
            m
            for m, paths in layers.items()
            if paths[1:] and (everything or needs_compaction(*paths))
        )
        if months:
            to_compact = {month: layers[month] for month in months}
            snapshot_df, patch_df = self._bottom_and_patches(to_compact)
            self.replace_months(
                self._filled(
                    self._newest_in_shards(
                        snapshot_df, patch_df, self.rows_in(to_compact)
                    )
                )
            )
        return months

    def superseded(self) -> list[str]:
        """List superseded or abandoned version and partition directories, for retention rules to expire."""
        current = self._current_versions()
        if not current:
            return []
        active_dirs = {
            path for paths in self._layers(current).values() for path in paths if path
        }
        # Retain the last full overwrite even if it has no active partitions, because it masks the base table.
        retained = {
            current[-1],
            *map(_parse_version, active_dirs),
            *(name for name in current if name.endswith(WHOLE)),
        }
        version_dirs = {
            path.rpartition("/")[2]: path
            for path in folders.glob_paths(self.spark, f"{self.folder}/v*")
        }
        obsolete_dirs = [
            path
            for name, path in version_dirs.items()
            if name < current[-1] and name not in retained
        ]
        return obsolete_dirs + [
            path for path in self._month_folders(retained) if path not in active_dirs
        ]

    def _write(self, df: DataFrame, kind: str, extra_cols: Collection[str] = ()) -> int:
        staged, row_count = self.stage(df, kind, extra_cols)
        if row_count or kind == WHOLE:
            staged.publish()
        else:
            staged.discard()
        return row_count

    def _rows(self, months: Collection[int] | None) -> DataFrame:
        versions = self._current_versions()
        layers = {
            month: paths
            for month, paths in self._layers(versions).items()
            if months is None or month in months
        }
        patched = {month: paths for month, paths in layers.items() if len(paths) > 1}
        dfs = [self._overlaid(patched)] if patched else []
        if self._shows_base(versions):
            base_filter = (
                ~in_months(layers)
                if months is None
                else in_months(set(months) - set(layers))
            )
            dfs.append(self._scan(self.base).filter(base_filter))
        if len(patched) < len(layers) or not dfs:
            dfs.append(
                self._scan(
                    *(
                        paths[0]
                        for month, paths in layers.items()
                        if month not in patched
                    )
                )
            )
        return reduce(DataFrame.unionByName, dfs)

    def _filled(self, df: DataFrame) -> DataFrame:
        return with_defaults(df, self.spec).fillna(0, ["batch_no", "revalued_in"])

    def _scan(self, *paths: str) -> DataFrame:
        return read_parquet(self.spark, self.spec.with_columns(**LINEAGE), *paths)

    def _scan_layers(self, layers: Layers) -> DataFrame:
        """Read all rows in `layers`, adding a `version` column that is null for base table rows."""
        version = F.element_at(F.split(F.input_file_name(), "/"), -3)
        df = self._scan(
            *(path for paths in layers.values() for path in paths if path)
        ).withColumn("version", version)
        if base_months := [month for month, paths in layers.items() if None in paths]:
            df = df.unionByName(
                self._scan(self.base).filter(in_months(base_months)),
                allowMissingColumns=True,
            )
        return df

    def _overlaid(self, layers: Layers) -> DataFrame:
        """Merge the layers, keeping the latest row per key. Most unpatched days avoid the shuffle."""
        snapshot_df, patch_df = self._bottom_and_patches(layers)
        patch_bytes = sum(
            folders.size(self.spark, path)
            for paths in layers.values()
            for path in paths[1:]
        )
        if patch_bytes > BROADCAST_PATCH_BYTES:
            counts = self.rows_in(layers)
            patch_row_count = self.rows_in(
                {month: paths[1:] for month, paths in layers.items()}
            ).total()
            changed = changed_days_prefilter(patch_df, patch_row_count, self.day)
            return self._newest_in_shards(
                snapshot_df.filter(changed), patch_df, counts
            ).unionByName(snapshot_df.filter(~changed))
        key_cols = list(self.spec.key)
        latest_df = patch_df
        if any(paths[2:] for paths in layers.values()):
            row_num = F.row_number().over(
                Window.partitionBy(key_cols).orderBy(F.desc("batch_no"))
            )
            latest_df = (
                patch_df.withColumn("place", row_num).filter("place = 1").drop("place")
            )
        return latest_df.unionByName(
            snapshot_df.join(patch_df.select(key_cols), key_cols, "left_anti")
        )

    def _bottom_and_patches(self, layers: Layers) -> tuple[DataFrame, DataFrame]:
        snapshot_df = self._scan(*(paths[0] for paths in layers.values() if paths[0]))
        if base_months := [
            month for month, paths in layers.items() if paths[0] is None
        ]:
            snapshot_df = snapshot_df.unionByName(
                self._scan(self.base).filter(in_months(base_months))
            )
        return snapshot_df, self._scan(
            *(path for paths in layers.values() for path in paths[1:])
        )

    def _newest_in_shards(
        self, snapshot_df: DataFrame, patch_df: DataFrame, row_counts: Counter[int]
    ) -> DataFrame:
        """Merge the patches into the snapshot in one shuffle. The result is partitioned by `in_shards` and sorted."""
        df = snapshot_df.withColumn("_patch", F.lit(False)).unionByName(
            patch_df.withColumn("_patch", F.lit(True))
        )
        latest_first = sharded_key_window(self.spec.key, row_counts).orderBy(
            F.desc("_patch"), F.desc("batch_no")
        )
        is_superseded = F.lag("_patch", default=False).over(latest_first)
        flagged_df = in_shards(df, row_counts, self.day).withColumn(
            "_covered", is_superseded
        )
        return flagged_df.filter(~F.col("_covered")).select(snapshot_df.columns)

    def _current_versions(self) -> list[str]:
        """List the versions from the last full overwrite onward."""
        versions = self.versions()
        last_overwrite = max(
            (name for name in versions if name.endswith(WHOLE)), default=""
        )
        return [name for name in versions if name >= last_overwrite]

    def _shows_base(self, versions: list[str]) -> bool:
        return self.base is not None and not any(
            name.endswith(WHOLE) for name in versions
        )

    def _month_folders(self, versions: Collection[str]) -> list[str]:
        paths = (
            folders.glob_paths(self.spark, f"{self.folder}/v*/month=*")
            if versions
            else []
        )
        return [path for path in paths if _parse_version(path) in versions]

    def _layers(self, versions: list[str]) -> Layers:
        """Map each written month to its layer directories."""
        layers = {}
        base_layers = [None] if self._shows_base(versions) else []
        for path in self._month_folders(set(versions)):
            month = int(path.rpartition("=")[2])
            layers[month] = (
                [*layers.get(month, base_layers), path]
                if _parse_version(path).endswith(PATCH)
                else [path]
            )
        return layers


class DerivedTable(MonthlyTable):
    """A table computed from source tables. Each row records the last batch of each source it was computed from.

    Every update brings the whole table up to those batches, so any row of the latest write gives the table's freshness.
    """

    def __init__(
        self,
        spark: SparkSession,
        spec: TableSpec,
        folder: str,
        sources: Sequence[MonthlyTable],
    ):
        super().__init__(spark, spec, folder)
        self.sources = sources
        self._batch_columns = [f"{source.spec.name}_batch" for source in sources]

    def source_batches(self) -> list[int]:
        """Return the latest batch number of each source.

        Call this before reading the sources, so later merges count as unprocessed whether or not the read saw them.
        """
        return [source.last_batch() for source in self.sources]

    def outdated(self) -> ChangeSet | None:
        """Return the source changes since the last processed batches, or None if a full refresh is required."""
        processed = dict(zip(self.sources, self._batches_read()))
        if any(
            batch is None or batch < source.last_batch(WHOLE)
            for source, batch in processed.items()
        ):
            return None
        changes = [
            source.revalued_since(batch)
            for source, batch in processed.items()
            if batch < source.last_batch()
        ]
        return ChangeSet(reduce(DataFrame.union, changes) if changes else None)

    def is_current(self) -> bool:
        changes = self.outdated()
        return changes is not None and changes.is_empty()

    def update(self, df: DataFrame, batches: Sequence[int], kind: str) -> int:
        """Write all rows that needed recomputing as of `source_batches`, and return the row count.

        If an incremental update produces no rows, one existing row is rewritten to record the new batch numbers.
        """
        row_count = self._write_as_of(df, batches, kind)
        if not row_count and kind != WHOLE:
            self._write_as_of(
                self.read(sorted(self._layers(self._current_versions()))[-1:]).limit(1),
                batches,
                PATCH,
            )
        if kind != WHOLE:
            self.fold()
        return row_count

    def replace_months(self, df: DataFrame) -> int:
        """Overwrite the months present in `df`, preserving the recorded source batch numbers."""
        return self._write_as_of(df, self._batches_read(), MONTHS)

    def stage(
        self, df: DataFrame, kind: str = MONTHS, extra_cols: Collection[str] = ()
    ) -> tuple[StagedVersion, int]:
        """Rebalance by month before staging, since derived rows are unordered. Spark splits skewed months."""
        return super().stage(
            df.withColumn("month", self.month).hint("rebalance", "month"),
            kind,
            extra_cols,
        )

    def _write_as_of(
        self, df: DataFrame, batches: Sequence[int | None], kind: str
    ) -> int:
        batch_cols = {
            name: F.lit(batch).cast("long")
            for name, batch in zip(self._batch_columns, batches)
        }
        return self._write(df.withColumns(batch_cols), kind, self._batch_columns)

    def _batches_read(self) -> Sequence[int | None]:
        latest_paths = self._month_folders(self.versions()[-1:])[:1]
        spec = self.spec.with_columns(**dict.fromkeys(self._batch_columns, "long"))
        row = (
            latest_paths
            and read_parquet(self.spark, spec, *latest_paths)
            .select(self._batch_columns)
            .first()
        )
        return row or [None] * len(self.sources)


def _parse_version(month_folder: str) -> str:
    return month_folder.split("/")[-2]


def _parse_batch_no(version: str) -> int:
    return int(version[1:].partition("-")[0])


def in_months(months: Collection[int]) -> Column:
    """Build a filter for `period_utc` in the given YYYYMM months, using ranges to allow Parquet predicate pushdown."""

    def month_start(index: int) -> str:
        return f"TIMESTAMP '{index // 12:04d}-{index % 12 + 1:02d}-01 00:00:00Z'"

    indexes = sorted({month // 100 * 12 + month % 100 - 1 for month in months})
    spans = [
        [index for _, index in group]
        for _, group in groupby(enumerate(indexes), lambda pair: pair[1] - pair[0])
    ]
    predicates = [
        f"(period_utc >= {month_start(span[0])} AND period_utc < {month_start(span[-1] + 1)})"
        for span in spans
    ]
    return F.expr(" OR ".join(predicates) or "false")
