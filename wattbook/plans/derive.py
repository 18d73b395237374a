"""Derive stage: compute the metrics and daily demand tables from stored demand and generation."""

from collections.abc import Collection

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from wattbook.functions.clock import to_utc_date, utc_now
from wattbook.operators.metrics import HOUR_KEY, derive_metrics
from wattbook.operators.series import daily_demand
from wattbook.operators.sieve import (
    expand_hour_offsets,
    adjacent_hours_prefilter,
    changed_days_prefilter,
)
from wattbook.plans.runs import Run, log, log_stages
from wattbook.sources.store import Store
from wattbook.sources.tables import MONTHS, PATCH, WHOLE, in_months


def derive(store: Store, run: Run | None = None, incremental: bool = False) -> int:
    """Recompute all metrics, or only stale months if `incremental`, and log the stage. Returns the written row count.

    Both modes give the same table as long as the metric definitions are unchanged. After a change, recompute in full.
    """
    started_at = utc_now()
    row_count = update_metrics(store) if incremental else replace_metrics(store)
    log_stages(
        store,
        run or Run(),
        started_at,
        {"stage": "derive", "rows_valid": row_count, "rows_upserted": row_count},
    )
    return row_count


def replace_metrics(store: Store) -> int:
    batches = store.metrics.source_batches()
    row_count = store.metrics.update(
        derive_metrics(store.demand.read(), store.fuelmix.read()), batches, WHOLE
    )
    if not row_count:
        log.warning(
            "the metrics table is empty: no region has both demand and generation for the same hour"
        )
    return row_count


def update_metrics(store: Store) -> int:
    """Recompute metrics for the months affected by source table changes. Returns the written row count."""
    batches = store.metrics.source_batches()
    changes = store.metrics.outdated()
    if changes is None:
        return replace_metrics(store)
    if not changes.months:
        return 0
    source_months = _with_previous_months(changes.months)
    metrics = derive_metrics(
        store.demand.read(source_months), store.fuelmix.read(source_months)
    )
    return store.metrics.update(
        metrics.filter(in_months(changes.months)), batches, MONTHS
    )


def patch_metrics(store: Store) -> int:
    """Like `update_metrics`, but for small changes: recompute only each changed hour and the hour after it."""
    batches = store.metrics.source_batches()
    changes = store.metrics.outdated()
    if changes is None:
        return replace_metrics(store)
    if not changes.months:
        return 0
    months = _with_previous_months(changes.months)
    prefilter = adjacent_hours_prefilter(changes.hours, changes.count)
    sources = (
        table.read(months).filter(prefilter) for table in (store.demand, store.fuelmix)
    )
    # Force a sort-merge join: Spark estimates size from the compressed files and would broadcast millions of rows.
    stale_hours = expand_hour_offsets(changes.hours, 0, 1).distinct().hint("merge")
    affected = (
        derive_metrics(*sources)
        .filter(in_months(changes.months))
        .join(stale_hours, HOUR_KEY, "left_semi")
    )
    return store.metrics.update(affected, batches, PATCH)


def update_daily_demand(store: Store) -> int:
    """Recompute each region's changed days. Whole days are re-aggregated because a revision can lower the peak."""
    table = store.daily_demand
    batches = table.source_batches()
    changes = table.outdated()
    if changes is None:
        return table.update(daily_demand(store.demand.read()), batches, WHOLE)
    if not changes.months:
        return 0
    demand = store.demand.read(changes.months).filter(
        changed_days_prefilter(changes.hours, changes.count)
    )
    days = (
        changes.hours.select("region", to_utc_date("period_utc").alias("day_utc"))
        .distinct()
        .hint("merge")
    )
    return table.update(
        daily_demand(demand).join(days, ["region", "day_utc"]), batches, PATCH
    )


def _with_previous_months(months: Collection[int]) -> set[int]:
    """Add each month's preceding month, whose last hour is needed to compute the first ramp."""
    return {
        *months,
        *(month - 1 if month % 100 > 1 else month - 89 for month in months),
    }
