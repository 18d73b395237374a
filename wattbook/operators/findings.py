"""Summary statistics and window comparisons per region, from hourly rows with ramps. Ties go to the earliest hour."""

from collections.abc import Callable, Mapping, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from wattbook.functions.figures import (
    exact_mean_share_pct,
    exact_ratio,
    unpack_argmax_hour,
    unpack_argmin_hour,
    mean_of,
    percent_change,
    pack_argmax_key,
    pack_argmin_key,
    unpack_value,
    to_basis_points,
    overflow_safe_sum,
)
from wattbook.operators.spans import (
    Span,
    get_comparison_spans,
    partial_aggregate_by_span,
)

_MEANS = ("avg_demand_mwh", "avg_share_pct")
_STAT_COLUMNS = (
    *_MEANS,
    "peak_hour",
    "peak_mwh",
    "belly_hour",
    "belly_mwh",
    "max_ramp_mwh",
)
_BASELINES = {"prev": "previous", "yoy": "year_ago"}

_Formula = Callable[[Column, Column], Column]


def all_time_summary(hours: DataFrame, regions: DataFrame) -> DataFrame:
    """Return each region's all-time renewable share, plus the peak and duck-curve extremes for those in `regions`."""
    region_stats = hours.groupBy("region").agg(
        F.bround(exact_mean_share_pct(), 1).cast("double").alias("avg_share_pct"),
        F.max(pack_argmax_key("demand_mwh")).alias("peak"),
        F.bround(exact_ratio(F.max(to_basis_points()), F.lit(100)), 1)
        .cast("double")
        .alias("max_share_pct"),
        F.min("net_load_mwh").alias("min_net_load_mwh"),
        F.max("ramp_mwh_per_h").alias("max_ramp_mwh"),
    )
    is_listed = F.isnotnull("listed")
    has_share = F.isnotnull("avg_share_pct")
    duck_curve_columns = ("max_share_pct", "min_net_load_mwh", "max_ramp_mwh")
    return (
        region_stats.join(
            regions.select("region", F.lit(True).alias("listed")), "region", "left"
        )
        .filter(is_listed | has_share)
        .select(
            "region",
            "avg_share_pct",
            F.when(is_listed, unpack_argmax_hour(F.col("peak"))).alias("peak_hour"),
            F.when(is_listed, unpack_value(F.col("peak"))).alias("peak_mwh"),
            *(
                F.when(is_listed & has_share, F.col(name)).alias(name)
                for name in duck_curve_columns
            ),
        )
    )


def preset_window_stats(hours: DataFrame, presets: Mapping[str, Span]) -> DataFrame:
    """Return rounded means and extremes per region for each preset and its two baselines."""
    return _rounded_stats(hours, presets).withColumns(
        {name: F.col(name).cast("double") for name in _MEANS}
    )


def preset_findings(hours: DataFrame, presets: Mapping[str, Span]) -> DataFrame:
    """Compare each preset's statistics with its baselines.

    Changes are computed from the rounded means so that readers can check them against the published numbers.
    """
    return _compare_to_baselines(
        _rounded_stats(hours, presets),
        ["preset", "region"],
        demand_change=lambda current, baseline: F.bround(
            exact_ratio((current - baseline) * 1000, baseline * 10, digits=23), 1
        ),
        share_change=lambda current, baseline: F.bround(current - baseline, 1),
    )


def custom_findings(hours: DataFrame, regions: DataFrame, span: Span) -> DataFrame:
    """Compare a custom span with its baselines, without rounding.

    The span must have a start. A requested region without data gets a row of nulls.
    """
    spans = {(role,): window for role, window in span.with_baselines().items()}
    stats = _window_stats(
        hours,
        spans,
        ["window_role"],
        mean=lambda total, count: total.cast("double") / count,
    )
    stats = stats.withColumns({name: F.col(name).cast("double") for name in _MEANS})
    findings = _compare_to_baselines(
        stats, ["region"], percent_change, lambda current, baseline: current - baseline
    )
    return regions.select("region").join(findings, "region", "left")


def _window_stats(
    hours: DataFrame,
    spans: Mapping[tuple[str, ...], Span],
    label_columns: Sequence[str],
    mean: _Formula = mean_of,
) -> DataFrame:
    """Return one row of statistics per span and region with demand data. Means are exact decimals by default."""
    partials = partial_aggregate_by_span(
        hours,
        spans,
        label_columns,
        keys=[],
        aggregates=[
            F.count("demand_mwh").alias("hours"),
            overflow_safe_sum("demand_mwh").alias("demand"),
            F.count("renewable_share").alias("share_hours"),
            F.sum(to_basis_points()).alias("share"),
            F.max(pack_argmax_key("demand_mwh")).alias("peak"),
            F.min(pack_argmin_key("net_load_mwh")).alias("belly"),
            F.max("ramp_mwh_per_h").alias("ramp"),
        ],
    )
    peak_demand_key = F.max("peak")
    min_net_load_key = F.min("belly")
    return partials.groupBy(*label_columns, "region").agg(
        F.sum("hours").alias("demand_hours"),
        mean(F.sum("demand"), F.sum("hours")).alias("avg_demand_mwh"),
        exact_ratio(F.sum("share"), F.sum("share_hours") * 100).alias("avg_share_pct"),
        unpack_argmax_hour(peak_demand_key).alias("peak_hour"),
        unpack_value(peak_demand_key).alias("peak_mwh"),
        unpack_argmin_hour(min_net_load_key).alias("belly_hour"),
        unpack_value(min_net_load_key).alias("belly_mwh"),
        F.max("ramp").alias("max_ramp_mwh"),
    )


def _rounded_stats(hours: DataFrame, presets: Mapping[str, Span]) -> DataFrame:
    rounded_means = {
        "avg_demand_mwh": F.bround("avg_demand_mwh", 1),
        "avg_share_pct": F.bround("avg_share_pct", 2),
    }
    return _window_stats(
        hours, get_comparison_spans(presets), ["preset", "window_role"]
    ).withColumns(rounded_means)


def _compare_to_baselines(
    stats: DataFrame, keys: list[str], demand_change: _Formula, share_change: _Formula
) -> DataFrame:
    def pivot_stat(role: str, stat: str) -> Column:
        return F.expr(f"max(CASE WHEN window_role = '{role}' THEN {stat} END)")

    def build_change_columns(
        alias_template: str, stat: str, change_fn: _Formula
    ) -> list[Column]:
        return [
            change_fn(pivot_stat("current", stat), pivot_stat(role, stat))
            .cast("double")
            .alias(alias_template.format(label))
            for label, role in _BASELINES.items()
        ]

    return (
        stats.groupBy(keys)
        .agg(
            *(pivot_stat("current", stat).alias(stat) for stat in _STAT_COLUMNS),
            *build_change_columns("demand_vs_{}_pct", "avg_demand_mwh", demand_change),
            *build_change_columns("share_vs_{}_pts", "avg_share_pct", share_change),
        )
        .filter(F.isnotnull("avg_demand_mwh"))
        .withColumns({name: F.col(name).cast("double") for name in _MEANS})
    )
