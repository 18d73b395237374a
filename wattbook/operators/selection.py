"""Select the source rows for a load: an explicit window, an incremental window, or a monthly backfill."""

from dataclasses import dataclass
from datetime import datetime, timedelta

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from wattbook import policy
from wattbook.functions.clock import as_utc
from wattbook.operators.regions import filter_listed_regions
from wattbook.operators.spans import get_data_span
from wattbook.schemas import DEMAND


@dataclass(frozen=True)
class LoadWindow:
    """An inclusive range of `YYYY-MM-DDTHH` hours. Periods are not validated yet, so they are compared as strings."""

    first: str
    last: str

    def __post_init__(self) -> None:
        if self.last < self.first:
            raise ValueError(
                f"the window ends at {self.last}, before it starts at {self.first}"
            )

    @property
    def label(self) -> str:
        return f"{self.first}_{self.last}"

    @property
    def holds(self) -> Column:
        return F.col("period").between(self.first, self.last)


def incremental_window(
    demand: DataFrame,
    now: datetime,
    overlap: timedelta = policy.REVISION_LOOKBACK,
    initial_lookback: timedelta = policy.INITIAL_LOAD_LOOKBACK,
) -> LoadWindow:
    """Return the window from `overlap` before the latest stored hour until `now`.

    The high-water mark is capped at `now`, so that a future-dated row cannot stall loads.
    """
    now = as_utc(now)
    data_span = get_data_span(demand)
    start = (
        now - initial_lookback
        if data_span.is_empty
        else min(data_span.last_hour, now) - overlap
    )
    return LoadWindow(start.isoformat()[:13], now.isoformat()[:13])


def month_windows(
    now: datetime, num_months: int = policy.BACKFILL_MONTHS
) -> list[LoadWindow]:
    """Return windows for the preceding calendar months, oldest first. Each includes the next month's first hour."""
    if num_months < 1:
        raise ValueError("months must be at least 1")
    today = as_utc(now)
    current = today.year * 12 + today.month - 1
    starts = [
        f"{index // 12:04d}-{index % 12 + 1:02d}-01T00"
        for index in range(current - num_months, current + 1)
    ]
    return [LoadWindow(first, last) for first, last in zip(starts, starts[1:])]


def is_requested(window: LoadWindow) -> Column:
    """Return a predicate for the rows that a load of `window` requests.

    Demand is filtered by its series code. Fuel types are not filtered, because a region may add one at any time.
    """
    return window.holds & (
        (F.col("dataset") != DEMAND.name) | (F.col("kind") == policy.DEMAND_KIND)
    )


def scan_labelled_windows(
    feed: DataFrame, regions: DataFrame, windows: list[LoadWindow]
) -> DataFrame:
    """Select the rows for `regions` in a single scan, emitting each once per matching window with `window_label`."""
    overall = LoadWindow(
        min(window.first for window in windows), max(window.last for window in windows)
    )
    labels = F.array(*(F.when(window.holds, window.label) for window in windows))
    requested = filter_listed_regions(
        feed.filter(is_requested(overall)), regions, "respondent"
    )
    return requested.withColumn("window_label", F.explode(labels)).filter(
        F.isnotnull("window_label")
    )


def scan_window(feed: DataFrame, regions: DataFrame, window: LoadWindow) -> DataFrame:
    """Return the rows that a load of `window` would fetch, keeping every revision but dropping duplicate deliveries."""
    columns = [
        "dataset",
        "row_id",
        "fetched_at",
        "period",
        "respondent",
        "kind",
        "value",
    ]
    return filter_listed_regions(
        feed.filter(is_requested(window)).select(columns).distinct(),
        regions,
        "respondent",
    )
