"""The store: the landing zone and all maintained tables under one root directory."""

from collections.abc import Callable

from pyspark.sql import Column, SparkSession

from wattbook import schemas
from wattbook.schemas import Dataset, TableSpec
from wattbook.session import apply_default_conf
from wattbook.sources import folders
from wattbook.sources.bronze import Bronze
from wattbook.sources.inputs import Inputs, table_path
from wattbook.sources.logs import (
    Ledger,
    LogTable,
    arrival,
    day_of_writing,
    fetch_day,
    run_day,
    start_day,
)
from wattbook.sources.scratch import scratch_folder
from wattbook.sources.tables import DerivedTable, MonthlyTable, SnapshotTable


class Store:
    """Provides access to the tables under `root`. Unwritten tables read as empty, so a new store needs no setup.

    `base` is a directory of existing `<name>.parquet` tables to build on. They are read in place, and only modified
    months are copied under `root`. The base path is persisted, so it only needs to be passed once.
    """

    def __init__(self, spark: SparkSession, root: str, base: str | None = None):
        self.spark = apply_default_conf(spark)
        self.root = str(root)
        self.base = self._settle_base(base)
        self.bronze = Bronze(spark, f"{root}/bronze")
        self.demand = self._monthly(schemas.DEMAND_HOURLY)
        self.fuelmix = self._monthly(schemas.FUELMIX_HOURLY)
        self.metrics = self._derived(schemas.METRICS_HOURLY, self.demand, self.fuelmix)
        self.daily_demand = self._derived(schemas.DEMAND_DAILY, self.demand)
        self.history = MonthlyTable(
            spark, schemas.REVISION_HISTORY, f"{root}/revision_history"
        )
        self.refetch_windows = SnapshotTable(
            spark, schemas.REFETCH_WINDOWS, f"{root}/refetch_windows"
        )
        self.quarantine = self._log(
            schemas.QUARANTINE, fetch_day, self._base_of(schemas.QUARANTINE)
        )
        self.ledger = self._log(
            schemas.RUN_LEDGER, start_day, self._base_of(schemas.RUN_LEDGER), Ledger
        )
        self.ingested_pages = self._log(schemas.INGESTED_PAGES, run_day)
        self.row_sightings = self._log(schemas.ROW_SIGHTINGS, day_of_writing)
        self.page_verdicts = self._log(schemas.PAGE_VERDICTS, run_day)
        self.fetch_progress = self._log(schemas.FETCH_PROGRESS, day_of_writing)
        self.taken_files = self.taken_by("documents")

    @classmethod
    def scratch(cls, spark: SparkSession, base: str | None = None) -> "Store":
        """Create a store in the shared scratch directory, to run jobs against `base` without modifying it."""
        return cls(spark, scratch_folder(spark, "store"), base)

    def with_inputs(self, input_dir: str) -> Inputs:
        """Build query inputs from the store's current tables, its bronze documents and other tables in `input_dir`.

        The stored metrics are included only if no merge has made them stale.
        """
        hourly_tables = [
            self.demand,
            self.fuelmix,
            *([self.metrics] if self.metrics.is_current() else []),
        ]
        snapshots = {table.spec: table.read() for table in hourly_tables}
        lazy_readers = {
            table.spec: table.read for table in (self.quarantine, self.ledger)
        }
        return Inputs(
            self.spark,
            input_dir,
            {**snapshots, **lazy_readers, schemas.BRONZE_FILES: self.bronze.documents},
        )

    def table_named(self, name: str) -> MonthlyTable | LogTable:
        tables = {table.spec.name: table for table in self.main_tables}
        if name not in tables:
            raise ValueError(
                f"there is no table {name!r}; choose one of {', '.join(tables)}"
            )
        return tables[name]

    @property
    def main_tables(self) -> list[MonthlyTable | LogTable]:
        return [self.demand, self.fuelmix, self.metrics, self.quarantine, self.ledger]

    @property
    def logs(self) -> list[LogTable]:
        checkpoint_dirs = folders.glob_paths(
            self.spark, self.checkpoint_folder("*-watched")
        )
        file_logs = [self.taken_by(path.rpartition("/")[2]) for path in checkpoint_dirs]
        return [
            table for table in vars(self).values() if isinstance(table, LogTable)
        ] + file_logs

    def table_of(self, dataset: Dataset) -> MonthlyTable:
        return self.demand if dataset is schemas.DEMAND else self.fuelmix

    def checkpoint_folder(self, stream_name: str) -> str:
        """Return a stream's checkpoint directory, which is stored alongside the tables it tracks."""
        return f"{self.root}/checkpoints/{stream_name}"

    def taken_by(self, stream_name: str) -> LogTable:
        """Return the log of files that a stream has discovered in arrival directories."""
        return LogTable(
            self.spark,
            schemas.TAKEN_FILES,
            f"{self.checkpoint_folder(stream_name)}/taken",
            arrival,
        )

    def _monthly(self, spec: TableSpec) -> MonthlyTable:
        return MonthlyTable(
            self.spark, spec, f"{self.root}/{spec.name}", self._base_of(spec)
        )

    def _derived(self, spec: TableSpec, *sources: MonthlyTable) -> DerivedTable:
        return DerivedTable(self.spark, spec, f"{self.root}/{spec.name}", sources)

    def _log(
        self,
        spec: TableSpec,
        day: Callable[[], Column],
        base: str | None = None,
        table_cls=LogTable,
    ) -> LogTable:
        return table_cls(self.spark, spec, f"{self.root}/{spec.name}", day, base)

    def _settle_base(self, base: str | None) -> str | None:
        """Resolve, validate and persist the base path.

        A job run with a missing or different base would write months that lack the original base's rows.
        """
        marker_path = f"{self.root}/_BASE"
        stored_base = folders.read_text_file(self.spark, marker_path)
        resolved_base = (
            folders.qualify_path(self.spark, str(base)) if base else stored_base
        )
        if stored_base and resolved_base != stored_base:
            raise ValueError(
                f"{self.root} carries on from {stored_base}, not from {resolved_base}"
            )
        if resolved_base and not folders.exists(self.spark, resolved_base):
            raise ValueError(f"the base folder {resolved_base} does not exist")
        if resolved_base and not stored_base:
            folders.write_text_file(self.spark, marker_path, resolved_base)
        return resolved_base or None

    def _base_of(self, spec: TableSpec) -> str | None:
        if self.base is None:
            return None
        path = table_path(self.base, spec)
        return path if folders.exists(self.spark, path) else None
