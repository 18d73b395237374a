"""Report stage: publish the data marts for the public page as JSON.

Each run writes a complete version, `<folder>/v<number>-.../<part>/`, which then atomically replaces the previous one.
"""

from contextlib import nullcontext
from dataclasses import asdict
from datetime import datetime
from functools import partial, reduce
from typing import NamedTuple

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from wattbook import policy
from wattbook.functions.clock import utc_now
from wattbook.operators import audit, findings, profiles, series
from wattbook.operators.coverage import coverage
from wattbook.operators.metrics import HOUR_KEY, derive_metrics
from wattbook.operators.regions import filter_listed_regions
from wattbook.operators.spans import (
    Span,
    get_comparison_spans,
    get_data_span,
    get_preset_spans,
)
from wattbook.plans.runs import Run, log_stages
from wattbook.session import run_concurrently
from wattbook.sources.exports import export_json
from wattbook.sources.folders import StagedVersion, list_published_versions
from wattbook.sources.inputs import literal_dataframe
from wattbook.sources.scratch import temporary_table
from wattbook.sources.store import Store


class MartSpec(NamedTuple):
    """A mart's sort columns within a region, and the column summed for its control total."""

    order: tuple[str, ...]
    summed: str


MARTS = {
    "findings": MartSpec(("preset",), "peak_mwh"),
    "daily": MartSpec(("day_utc",), "avg_demand_mwh"),
    "hourly": MartSpec(("hour_utc",), "demand_mwh"),
    "profile": MartSpec(("preset", "hour_of_day"), "avg_demand_mwh"),
}


def publish_report(
    store: Store,
    regions: DataFrame,
    folder: str,
    run: Run | None = None,
    anchor: datetime | None = None,
) -> dict[str, DataFrame]:
    """Publish the listed regions' four marts, their windows and the quality panel. Returns a DataFrame per output.

    Windows end at `anchor` if given, otherwise after the latest demand hour. Stale metrics are derived on the fly.
    """
    started_at = utc_now()
    demand = store.demand.read()
    fuelmix = store.fuelmix.read()
    data_span = get_data_span(demand, anchor)
    panel = {
        "windows": _build_report_windows(store.spark, data_span),
        "coverage": coverage(demand),
        "quality": audit.quality_summary(demand, fuelmix, store.quarantine.read()),
        "runs": audit.recent_runs(store.ledger.read(), policy.REPORT_RUNS).drop(
            "in_report"
        ),
    }
    if store.metrics.is_current():
        metrics_context = nullcontext(store.metrics.read())
    else:
        metrics_context = temporary_table(derive_metrics(demand, fuelmix), "metrics")

    version = StagedVersion(store.spark, str(folder))

    def export(name: str, df: DataFrame) -> DataFrame:
        return export_json(
            df, f"{version.path}/{name}", MARTS[name].order if name in MARTS else ()
        )

    with metrics_context as metrics:
        parts = _build_marts(demand, metrics, regions, data_span) | panel
        published = dict(
            zip(
                parts,
                run_concurrently(
                    store.spark, *(partial(export, *part) for part in parts.items())
                ),
            )
        )
    version.publish()
    log_stages(store, run or Run(), started_at, {"stage": "report"})
    return published


def get_latest_report_path(spark: SparkSession, folder: str) -> str | None:
    """Return the path of the latest published report, or None if there is none."""
    return max(list_published_versions(spark, str(folder)), default=None)


def compute_control_totals(published: dict[str, DataFrame]) -> DataFrame:
    """Count rows and sum demand per mart and region to reconcile with the store. Sums are null on 64-bit overflow."""
    mart_dfs = (
        published[name].select(
            F.lit(name).alias("mart"), "region", F.col(mart.summed).alias("mwh")
        )
        for name, mart in MARTS.items()
    )
    return (
        reduce(DataFrame.unionByName, mart_dfs)
        .groupBy("mart", "region")
        .agg(F.count("*").alias("entries"), F.try_sum("mwh").alias("demand_sum_mwh"))
    )


def _build_marts(
    demand: DataFrame, metrics: DataFrame, regions: DataFrame, data_span: Span
) -> dict[str, DataFrame]:
    """Build the marts. Aggregates ignore nulls, so full-history marts use a union; only recent hours are joined."""
    presets = get_preset_spans(data_span)
    recent = data_span.last_days(policy.RECENT_DAYS)
    combined = demand.unionByName(metrics, allowMissingColumns=True)
    marts = {
        "findings": findings.preset_findings(combined, presets),
        "daily": series.daily_series(combined),
        "hourly": series.hourly_series(
            demand.filter(recent.holds).join(metrics, HOUR_KEY, "left")
        ),
        "profile": profiles.hourly_profile(demand, presets),
    }
    return {name: filter_listed_regions(mart, regions) for name, mart in marts.items()}


def _build_report_windows(spark: SparkSession, data_span: Span) -> DataFrame:
    """Return the window bounds used by the findings, so that the page can label the periods it compares."""
    spans = (
        {} if data_span.is_empty else get_comparison_spans(get_preset_spans(data_span))
    )
    rows = [
        dict(preset=preset, window_role=role, **asdict(span))
        for (preset, role), span in spans.items()
    ]
    return literal_dataframe(
        spark, rows, "preset string, window_role string, start timestamp, end timestamp"
    )
