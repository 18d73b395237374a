"""Report and dashboard queries: findings, time series, profiles and exports.

Queries that accept a `span` support any date range. If it is omitted, they use the window described in their docstring,
which ends one hour after the latest stored demand hour, or at the anchor set by `Inputs.until`.
"""

from collections.abc import Sequence
from datetime import date
from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from wattbook import policy
from wattbook.functions.clock import to_utc_date
from wattbook.operators import findings, profiles, sentences, series
from wattbook.operators.metrics import HOUR_KEY, to_metric_rows
from wattbook.operators.regions import filter_listed_regions
from wattbook.operators.spans import Span, get_data_span, get_preset_spans
from wattbook.queries.hours import hours_of, get_unjoined_hourly_rows
from wattbook.session import run_concurrently
from wattbook.sources.exports import export_csv
from wattbook.sources.inputs import Inputs, Tables, open_tables
from wattbook.sources.scratch import scratch_folder

EXAMPLE_RANGE = Span.of_days(date(2024, 10, 20), date(2024, 11, 5))

# Value of the `preset` column for a caller-supplied span.
CUSTOM = "custom"


def question_answers(spark: SparkSession, tables: Tables) -> DataFrame:
    """Return an all-time summary per region: renewable share, peak demand and duck-curve extremes."""
    inputs = open_tables(spark, tables)
    return findings.all_time_summary(get_unjoined_hourly_rows(inputs), inputs.regions)


def preset_window_stats(spark: SparkSession, tables: Tables) -> DataFrame:
    """Return means and extremes per listed region for every preset window and its baselines."""
    inputs = open_tables(spark, tables)
    return filter_listed_regions(
        findings.preset_window_stats(hours_of(inputs), _get_preset_spans(inputs)),
        inputs.regions,
    )


def preset_findings(spark: SparkSession, tables: Tables) -> DataFrame:
    """Return each listed region's metrics per preset, with period-over-period and year-over-year changes."""
    inputs = open_tables(spark, tables)
    return filter_listed_regions(
        findings.preset_findings(hours_of(inputs), _get_preset_spans(inputs)),
        inputs.regions,
    )


def custom_findings(
    spark: SparkSession,
    tables: Tables,
    span: Span = EXAMPLE_RANGE,
    regions: Sequence[str] | None = None,
) -> DataFrame:
    """Compare a date range with the previous period and the prior year, for all or selected listed regions."""
    inputs = open_tables(spark, tables).only(regions)
    return findings.custom_findings(
        hours_of(inputs, *span.with_baselines().values()), inputs.regions, span
    )


def findings_text(
    spark: SparkSession, tables: Tables, span: Span | None = None
) -> DataFrame:
    """Format each preset's findings as sentences, with place names and human-readable units."""
    inputs = open_tables(spark, tables)
    if span is None:
        findings_df = findings.preset_findings(
            hours_of(inputs), _get_preset_spans(inputs)
        )
    else:
        findings_df = custom_findings(spark, inputs, span).withColumn(
            "preset", F.lit(CUSTOM)
        )
    return sentences.findings_text(findings_df, inputs.regions)


def daily_series(
    spark: SparkSession, tables: Tables, span: Span | None = None
) -> DataFrame:
    """Return daily mean demand and renewable share per listed region over the full history.

    If a span starts partway through a day, that day's means still cover the whole day.
    """
    inputs = open_tables(spark, tables)
    hourly_df = (
        hours_of(inputs) if span is None else hours_of(inputs, span.from_midnight())
    )
    return filter_listed_regions(series.daily_series(hourly_df), inputs.regions)


def aligned_daily_axis(
    spark: SparkSession, tables: Tables, span: Span | None = None
) -> DataFrame:
    """Align the last 90 days' daily series to a shared date axis for all listed regions with demand data."""
    inputs = open_tables(spark, tables)
    aligned_span = (
        span or _get_trailing_span(inputs, policy.DASHBOARD_DAYS)
    ).from_midnight()
    axis_days_df = (
        inputs.demand.filter(aligned_span.holds)
        .select("region", to_utc_date("period_utc").alias("day_utc"))
        .distinct()
    )
    return series.align_to_date_axis(
        series.daily_series(hours_of(inputs, aligned_span)),
        regions=filter_listed_regions(
            inputs.demand.select("region").distinct(), inputs.regions
        ),
        days=filter_listed_regions(axis_days_df, inputs.regions),
    )


def hourly_recent(
    spark: SparkSession, tables: Tables, span: Span | None = None
) -> DataFrame:
    """Return the last 30 days of hourly demand and net load per listed region."""
    inputs = open_tables(spark, tables)
    hourly_df = hours_of(inputs, span or _get_trailing_span(inputs, policy.RECENT_DAYS))
    return filter_listed_regions(series.hourly_series(hourly_df), inputs.regions)


def duck_day(
    spark: SparkSession, tables: Tables, span: Span | None = None
) -> DataFrame:
    """Return hourly demand and net load for each listed region's latest UTC day within the last 30 days."""
    inputs = open_tables(spark, tables)
    span = span or _get_trailing_span(inputs, policy.RECENT_DAYS)
    latest_days_df = filter_listed_regions(
        series.latest_day_per_region(inputs.demand.filter(span.holds)), inputs.regions
    )
    return series.duck_curve_series(hours_of(inputs, span), latest_days_df)


def latest_series(
    spark: SparkSession, tables: Tables, hours: int = policy.LIVE_HOURS
) -> DataFrame:
    """Return a dense series for a live chart: one row per listed region for each of the latest hours with metrics."""
    inputs = open_tables(spark, tables)
    return series.latest_series(
        partial(hours_of, inputs), inputs.regions, _get_data_span(inputs), hours
    )


def hourly_profile(spark: SparkSession, tables: Tables) -> DataFrame:
    """Return the 24-hour load profile (mean demand by UTC hour of day) per preset and listed region."""
    inputs = open_tables(spark, tables)
    return filter_listed_regions(
        profiles.hourly_profile(inputs.demand, _get_preset_spans(inputs)),
        inputs.regions,
    )


def profile_pivot(
    spark: SparkSession, tables: Tables, span: Span | None = None
) -> DataFrame:
    """Return mean demand per listed region over the last 90 days, pivoted by hour of day."""
    inputs = open_tables(spark, tables)
    span = span or _get_trailing_span(inputs, policy.DASHBOARD_DAYS)
    return filter_listed_regions(
        profiles.profile_pivot(inputs.demand, span), inputs.regions
    )


def trend_buckets(
    spark: SparkSession, tables: Tables, span: Span | None = None
) -> DataFrame:
    """Return demand and share trends per preset and listed region: daily for short windows, weekly for long ones."""
    inputs = open_tables(spark, tables)
    data_span = _get_data_span(inputs)
    hourly_df = hours_of(inputs) if span is None else hours_of(inputs, span)
    windows = get_preset_spans(data_span) if span is None else {CUSTOM: span}
    return filter_listed_regions(
        series.trend_buckets(hourly_df, windows, data_span), inputs.regions
    )


def trend_pivot(
    spark: SparkSession,
    tables: Tables,
    regions: Sequence[str],
    span: Span | None = None,
    figure: str = "avg_demand_mwh",
) -> DataFrame:
    """Pivot one `trend_buckets` metric into a column per selected region, for use in a line chart."""
    buckets_df = trend_buckets(spark, open_tables(spark, tables).only(regions), span)
    return series.trend_matrix(buckets_df, sorted(set(regions)), figure)


def day_max_ramp(spark: SparkSession, tables: Tables) -> DataFrame:
    """Return the maximum hourly net load ramp per region and day."""
    return series.day_max_ramp(to_metric_rows(hours_of(open_tables(spark, tables))))


def top_month(spark: SparkSession, tables: Tables) -> DataFrame:
    """Return the month with the highest mean demand for each region."""
    return series.peak_demand_month(open_tables(spark, tables).demand)


def month_share(spark: SparkSession, tables: Tables) -> DataFrame:
    """Return each region's monthly renewable share and its year-over-year change."""
    return series.monthly_renewable_share(hours_of(open_tables(spark, tables)))


def export_daily_csv(
    spark: SparkSession,
    tables: Tables,
    output: str | None = None,
    span: Span | None = None,
) -> DataFrame:
    """Write the last 90 days' daily series to `output` as CSV, then read it back and return it."""
    inputs = open_tables(spark, tables)
    daily_df = daily_series(
        spark, inputs, span or _get_trailing_span(inputs, policy.DASHBOARD_DAYS)
    )
    export_df = daily_df.withColumnsRenamed(
        {"day_utc": "day", "avg_share_pct": "avg_renewable_share_pct"}
    )
    return export_csv(export_df, output or scratch_folder(spark, "daily-csv"))


def export_hourly_csv(
    spark: SparkSession,
    tables: Tables,
    output: str | None = None,
    span: Span | None = None,
) -> DataFrame:
    """Write the last 30 days' hourly series to `output` as CSV, then read it back and return it."""
    return export_csv(
        hourly_recent(spark, tables, span),
        output or scratch_folder(spark, "hourly-csv"),
    )


def export_slice_csv(
    spark: SparkSession,
    tables: Tables,
    output: str | None = None,
    span: Span = EXAMPLE_RANGE,
) -> DataFrame:
    """Write a date range's rows to `output/demand` and `output/metrics` as CSV, then read back and left join them."""
    inputs, output = open_tables(spark, tables), output or scratch_folder(
        spark, "slice-csv"
    )
    demand_df = (
        inputs.demand.filter(span.holds)
        .drop("fetched_at")
        .replace("", None, "quality_flags")
    )
    metrics_df = to_metric_rows(hours_of(inputs, span))
    exported_demand_df, exported_metrics_df = run_concurrently(
        spark,
        lambda: export_csv(
            filter_listed_regions(demand_df, inputs.regions), f"{output}/demand"
        ),
        lambda: export_csv(
            filter_listed_regions(metrics_df, inputs.regions), f"{output}/metrics"
        ),
    )
    return exported_demand_df.join(exported_metrics_df, HOUR_KEY, "left")


def _get_data_span(inputs: Inputs) -> Span:
    return get_data_span(inputs.demand, inputs.anchor)


def _get_preset_spans(inputs: Inputs) -> dict[str, Span]:
    return get_preset_spans(_get_data_span(inputs))


def _get_trailing_span(inputs: Inputs, days: int) -> Span:
    return _get_data_span(inputs).last_days(days)
