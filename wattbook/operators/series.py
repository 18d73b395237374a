"""Time series for charts and exports: by hour, day, week and month."""

from collections.abc import Callable, Mapping, Sequence

from pyspark.sql import Column, DataFrame, Window, WindowSpec
from pyspark.sql import functions as F

from wattbook import policy
from wattbook.functions.clock import (
    to_utc_date,
    format_hour,
    epoch_hour,
    hour_of_day,
    hour_start,
    trunc_to_week,
    format_month_key,
    timestamp_to_month_key,
)
from wattbook.functions.figures import (
    exact_mean,
    exact_mean_share_pct,
    unpack_argmax_hour,
    pack_argmax_key,
    unpack_value,
    to_basis_points,
    overflow_safe_sum,
)
from wattbook.operators.metrics import HOUR_KEY, to_metric_rows
from wattbook.operators.spans import EPOCH, HOUR, Span, partial_aggregate_by_span


def daily_series(hourly: DataFrame) -> DataFrame:
    """Return mean demand and renewable share per region and UTC day, rounded half to even."""
    return hourly.groupBy("region", _day()).agg(
        _mean_demand(),
        F.bround(exact_mean_share_pct(), 2).cast("double").alias("avg_share_pct"),
    )


def daily_demand(demand: DataFrame) -> DataFrame:
    """Return the hour count, mean demand and peak demand per region and UTC day."""
    peak = F.max(pack_argmax_key("demand_mwh"))
    return demand.groupBy("region", _day()).agg(
        F.count("*").alias("demand_hours"),
        _mean_demand(),
        unpack_argmax_hour(peak).alias("peak_hour"),
        unpack_value(peak).alias("peak_mwh"),
    )


def day_max_ramp(metrics: DataFrame) -> DataFrame:
    """Return the maximum signed ramp per region and UTC day. The ramp across midnight belongs to the later day."""
    max_ramp = F.max(pack_argmax_key("ramp_mwh_per_h"))
    return metrics.groupBy("region", _day()).agg(
        F.count("ramp_mwh_per_h").alias("ramp_hours"),
        unpack_value(max_ramp).alias("max_ramp_mwh"),
        unpack_argmax_hour(max_ramp).alias("max_ramp_hour"),
    )


def align_to_date_axis(
    daily: DataFrame, regions: DataFrame, days: DataFrame
) -> DataFrame:
    """Align the daily series of `regions` to the distinct `day_utc` values in `days`, indexed from 0. Gaps are null.

    The axis has at most one entry per calendar day, so it is collected to the driver and exploded for each region.
    """
    epoch_days = sorted(days.agg(F.collect_set(F.unix_date("day_utc"))).first()[0])
    dates = F.transform(F.lit(epoch_days).cast("array<int>"), F.date_from_unix_date)
    date_spine = regions.select(
        "region", F.posexplode(dates).alias("day_index", "day_utc")
    )
    return date_spine.join(daily, ["region", "day_utc"], "left")


def hourly_series(hourly: DataFrame) -> DataFrame:
    """Return demand and net load for each available hour, with the hour formatted as a label."""
    return hourly.select(
        "region",
        format_hour("period_utc").alias("hour_utc"),
        "demand_mwh",
        "net_load_mwh",
    )


def latest_day_per_region(demand: DataFrame) -> DataFrame:
    """Return the UTC day of each region's latest row."""
    return demand.groupBy("region").agg(
        to_utc_date(F.max("period_utc")).alias("day_utc")
    )


def duck_curve_series(hourly: DataFrame, days: DataFrame) -> DataFrame:
    """Return hourly demand and net load for each `region` and `day_utc` in `days`."""
    return (
        hourly.withColumn("day_utc", to_utc_date("period_utc"))
        .join(days, ["region", "day_utc"], "left_semi")
        .select(
            "region",
            hour_of_day("period_utc").alias("hour_of_day"),
            "day_utc",
            "demand_mwh",
            "net_load_mwh",
        )
    )


def latest_metric_hours(
    read_hourly: Callable[[Span], DataFrame], data_span: Span, num_hours: int
) -> list[int]:
    """Return the latest `num_hours` epoch hours that have metrics in any region, oldest first.

    They are nearly always in the last few days, so the full history is scanned only if those days have too few.
    """
    for span in (data_span.last_days(num_hours // 24 + 2), data_span):
        metric_hours = to_metric_rows(read_hourly(span)).select(
            epoch_hour("period_utc").alias("hour")
        )
        latest_rows = metric_hours.distinct().orderBy(F.desc("hour")).take(num_hours)
        if len(latest_rows) == num_hours:
            break
    return sorted(row.hour for row in latest_rows)


def latest_series(
    read_hourly: Callable[[Span], DataFrame],
    regions: DataFrame,
    data_span: Span,
    num_hours: int,
) -> DataFrame:
    """Return a row for each region in `regions` at each of the latest metric hours. Missing values are null."""
    epoch_hours = latest_metric_hours(read_hourly, data_span, num_hours)
    periods = F.transform(F.lit(epoch_hours).cast("array<long>"), hour_start)
    hour_spine = regions.select("region", F.explode(periods).alias("period_utc"))
    recent_span = Span(
        EPOCH + HOUR * epoch_hours[0] if epoch_hours else data_span.end, data_span.end
    )
    return hour_spine.join(read_hourly(recent_span), HOUR_KEY, "left").select(
        *HOUR_KEY,
        "demand_mwh",
        (to_basis_points() / 100).alias("share_pct"),
        "net_load_mwh"
    )


def trend_buckets(
    hourly: DataFrame, presets: Mapping[str, Span], data_span: Span
) -> DataFrame:
    """Return unrounded means per preset, region and day, or per week (starting Monday) for long windows."""

    def get_grain(span: Span) -> str:
        return (
            "day"
            if (span.end - (span.start or data_span.start)).days
            <= policy.DAILY_TREND_MAX_DAYS
            else "week"
        )

    partials = partial_aggregate_by_span(
        hourly,
        {(preset, get_grain(span)): span for preset, span in presets.items()},
        ["preset", "grain"],
        keys=[_day()],
        aggregates=[
            F.count("*").alias("hours"),
            overflow_safe_sum("demand_mwh").alias("demand"),
            F.count("renewable_share").alias("share_hours"),
            F.sum(to_basis_points()).alias("share"),
        ],
    )
    bucket = F.when(F.col("grain") == "week", trunc_to_week("day_utc")).otherwise(
        F.col("day_utc")
    )
    return partials.groupBy(
        "preset", "region", bucket.alias("bucket_start"), "grain"
    ).agg(
        (F.sum("demand").cast("double") / F.sum("hours")).alias("avg_demand_mwh"),
        F.try_divide(F.sum("share"), F.sum("share_hours") * 100).alias("avg_share_pct"),
    )


def trend_matrix(
    buckets: DataFrame, regions: Sequence[str], metric_col: str = "avg_demand_mwh"
) -> DataFrame:
    """Pivot one metric from `trend_buckets` to a column per selected region, for use in a line chart."""
    selected = buckets.filter(F.col("region").isin(*regions))
    return (
        selected.groupBy("preset", "bucket_start")
        .pivot("region", list(regions))
        .max(metric_col)
    )


def peak_demand_month(demand: DataFrame) -> DataFrame:
    """Return each region's month with the highest rounded mean demand. Ties go to the earliest month."""
    monthly = demand.groupBy(
        "region", timestamp_to_month_key("period_utc").alias("month")
    ).agg(
        F.round(exact_mean("demand_mwh")).cast("long").alias("avg_demand_mwh"),
        F.count("*").alias("demand_hours"),
    )
    rank_window = Window.partitionBy("region").orderBy(
        F.desc("avg_demand_mwh"), "month"
    )
    return (
        monthly.withColumn("place", F.row_number().over(rank_window))
        .filter(F.col("place") == 1)
        .select(
            "region",
            format_month_key(F.col("month")).alias("month_utc"),
            "avg_demand_mwh",
            "demand_hours",
        )
    )


def monthly_renewable_share(hourly: DataFrame) -> DataFrame:
    """Return the mean renewable share and its year-over-year change per region and month with metrics."""
    monthly = (
        hourly.filter(F.isnotnull("net_load_mwh"))
        .groupBy("region", timestamp_to_month_key("period_utc").alias("month"))
        .agg(
            F.count("renewable_share").alias("share_hours"),
            F.round(exact_mean_share_pct(), 1).alias("pct"),
        )
    )
    return monthly.select(
        "region",
        format_month_key(F.col("month")).alias("month_utc"),
        "share_hours",
        F.col("pct").cast("double").alias("avg_share_pct"),
        (F.col("pct") - F.max("pct").over(prior_year_window("region")))
        .cast("double")
        .alias("share_vs_yoy_pts"),
    )


def prior_year_window(*keys: str) -> WindowSpec:
    """Return a window whose frame is the same month of the prior year. `month` must be a YYYYMM key."""
    return Window.partitionBy(*keys).orderBy("month").rangeBetween(-100, -100)


def _day() -> Column:
    return to_utc_date("period_utc").alias("day_utc")


def _mean_demand() -> Column:
    return F.bround(exact_mean("demand_mwh")).cast("long").alias("avg_demand_mwh")
