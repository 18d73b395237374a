"""Persist week-ahead forecasts so that they can be scored as actuals arrive."""

from datetime import datetime, timedelta

from pyspark.sql import DataFrame

from wattbook.functions.clock import as_utc
from wattbook.models.outlook import WEEK_HOURS, scorecard, forecast_week_ahead
from wattbook.operators.revisions import convert_raw_rows
from wattbook.operators.selection import LoadWindow
from wattbook.operators.spans import get_data_span
from wattbook.schemas import DEMAND, DEMAND_OUTLOOK
from wattbook.sources import folders
from wattbook.sources.inputs import empty_dataframe
from wattbook.sources.store import Store
from wattbook.sources.tables import SnapshotTable


def save_forecast(store: Store, regions: DataFrame) -> datetime | None:
    """Save a week-ahead forecast from the latest stored hour. Returns that origin, or None if the store is empty."""
    demand = store.demand.read()
    data_span = get_data_span(demand)
    if data_span.is_empty:
        return None
    _kept(store, data_span.last_hour).replace(
        forecast_week_ahead(demand, regions, data_span.last_hour)
    )
    return data_span.last_hour


def list_forecast_origins(store: Store) -> list[datetime]:
    """Return the origins of the saved forecasts, oldest first."""
    versions = folders.list_published_versions(
        store.spark, f"{store.root}/{DEMAND_OUTLOOK.name}/*"
    )
    return sorted(
        {as_utc(datetime.fromisoformat(path.split("/")[-2])) for path in versions}
    )


def score_forecast(
    store: Store, feed: DataFrame, origin: datetime | None = None
) -> DataFrame:
    """Return the `scorecard` of a saved forecast (default: latest), reading only that week's raw rows as actuals."""
    origins = list_forecast_origins(store)
    if origin is not None and as_utc(origin) not in origins:
        raise ValueError(f"no forecast from {origin} is kept")
    if not origins:
        return scorecard(
            empty_dataframe(store.spark, DEMAND_OUTLOOK.schema),
            convert_raw_rows(feed, DEMAND),
        )
    origin = as_utc(origin or origins[-1])
    week = LoadWindow(_label(origin), _label(origin + timedelta(hours=WEEK_HOURS)))
    return scorecard(
        _kept(store, origin).read(), convert_raw_rows(feed.filter(week.holds), DEMAND)
    )


def _kept(store: Store, origin: datetime) -> SnapshotTable:
    return SnapshotTable(
        store.spark,
        DEMAND_OUTLOOK,
        f"{store.root}/{DEMAND_OUTLOOK.name}/{_label(origin)}",
    )


def _label(hour: datetime) -> str:
    return hour.isoformat()[:13]
