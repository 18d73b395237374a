"""End-to-end pipelines: routine refresh, backfill, manual load and full rebuild."""

from collections.abc import Sequence
from datetime import datetime

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from wattbook import policy
from wattbook.operators.documents import extract_readings
from wattbook.operators.selection import LoadWindow, incremental_window, month_windows
from wattbook.plans.derive import derive
from wattbook.plans.ingest import ingest_rows
from wattbook.plans.report import publish_report
from wattbook.plans.runs import Run
from wattbook.plans.transform import (
    Load,
    read_bronze_readings,
    load_readings,
    transform_pending,
)
from wattbook.schemas import DATASETS, Dataset
from wattbook.sources import folders
from wattbook.sources.bronze import Bronze
from wattbook.sources.store import Store


def load_windows(
    store: Store,
    feed: DataFrame,
    regions: DataFrame,
    windows: list[LoadWindow],
    run: Run,
    incremental: bool = False,
    datasets: Sequence[Dataset] = DATASETS,
) -> dict[Dataset, Load]:
    """Land and merge the selected datasets' rows in the windows, then recompute metrics fully or incrementally."""
    selected = feed.filter(
        F.col("dataset").isin([dataset.name for dataset in datasets])
    )
    ingest_rows(store, selected, regions, windows, run)
    loads = transform_pending(store, run, datasets)
    derive(store, run, incremental)
    return loads


def refresh(
    store: Store,
    feed: DataFrame,
    regions: DataFrame,
    report_folder: str,
    now: datetime,
    run: Run | None = None,
    incremental: bool = False,
) -> dict[str, DataFrame]:
    """Load new and potentially revised rows, then republish the report. Returns the report's parts.

    If a run fails after merging demand, the next run gets a shorter load window. No data is lost, because landed rows
    stay pending until both tables have been merged.
    """
    run = run or Run()
    load_windows(
        store,
        feed,
        regions,
        [incremental_window(store.demand.read(), now)],
        run,
        incremental,
    )
    return publish_report(store, regions, report_folder, run)


def backfill(
    store: Store,
    feed: DataFrame,
    regions: DataFrame,
    now: datetime,
    months: int = policy.BACKFILL_MONTHS,
    run: Run | None = None,
) -> None:
    """Load the calendar months before the current one in a single scan of the feed."""
    load_windows(store, feed, regions, month_windows(now, months), run or Run())


def rebuild(store: Store, source: Bronze | DataFrame, run: Run | None = None) -> None:
    """Rebuild the store's tables solely from a landing zone or a DataFrame of its files.

    Existing rows are ignored, so a bad row written by a conversion bug cannot survive by taking precedence in a merge.
    """
    if store.base is not None:
        raise ValueError(
            f"{store.root} carries on from a base whose rows never landed; rebuild into a new store"
        )
    if isinstance(source, Bronze) and not folders.exists(store.spark, source.root):
        raise ValueError(f"the landing zone {source.root} does not exist")
    run = run or Run()
    readings = (
        read_bronze_readings(source)
        if isinstance(source, Bronze)
        else extract_readings(source)
    )
    load_readings(store, readings, run, replace=True)
    derive(store, run)
