"""Daily load profiles: by UTC hour for the report, and in local time for seasons, peaks and the duck curve."""

from collections.abc import Iterable, Mapping

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from wattbook.functions.clock import hour_of_day
from wattbook.functions.figures import mean_of, overflow_safe_sum
from wattbook.operators.spans import Span, partial_aggregate_by_span

DAY_HOURS = range(24)
MIDDAY_HOURS = range(10, 16)
EVENING_HOURS = range(16, 22)

# Three months each, starting with December.
SEASONS = ["winter", "spring", "summer", "autumn"]


def hourly_profile(demand: DataFrame, presets: Mapping[str, Span]) -> DataFrame:
    """Return rounded mean demand for all 24 UTC hours, per preset and region with data. Missing hours are 0."""
    partials = partial_aggregate_by_span(
        demand,
        {(preset,): span for preset, span in presets.items()},
        ["preset"],
        keys=[hour_of_day("period_utc").alias("hour")],
        aggregates=[
            F.count("*").alias("hours"),
            overflow_safe_sum("demand_mwh").alias("demand"),
        ],
    )
    mean = F.bround(mean_of(F.sum("demand"), F.sum("hours"))).cast("long")
    profiles = (
        partials.groupBy("preset", "region", "hour")
        .agg(mean.alias("mean"))
        .groupBy("preset", "region")
        .agg(
            F.map_from_entries(F.collect_list(F.struct("hour", "mean"))).alias("means")
        )
    )
    mean_or_zero = F.coalesce(F.try_element_at("means", "hour_of_day"), F.lit(0))
    return profiles.withColumn(
        "hour_of_day", F.explode(F.sequence(F.lit(0), F.lit(23)))
    ).select("preset", "region", "hour_of_day", mean_or_zero.alias("avg_demand_mwh"))


def profile_pivot(demand: DataFrame, span: Span) -> DataFrame:
    """Pivot unrounded mean demand to one row per region, with columns `h00` to `h23`. Missing hours are null."""
    by_hour = demand.filter(span.holds).withColumn("hour", hour_of_day("period_utc"))
    pivoted = by_hour.groupBy("region").pivot("hour", list(DAY_HOURS)).avg("demand_mwh")
    return pivoted.toDF("region", *(f"h{hour:02d}" for hour in DAY_HOURS))


def seasonal_profile(local_demand: DataFrame) -> DataFrame:
    """Return mean demand per region, season and local hour, and its ratio to the region's seasonal mean."""
    season = F.floor(F.month("local_day") % 12 / 3).cast("int")
    hourly_totals = local_demand.groupBy(
        "region", season.alias("season_no"), "local_hour"
    ).agg(
        F.count("*").alias("demand_hours"),
        overflow_safe_sum("demand_mwh").alias("demand"),
    )
    season_window = Window.partitionBy("region", "season_no")
    mean = F.col("demand").cast("double") / F.col("demand_hours")
    season_mean = F.sum("demand").over(season_window).cast("double") / F.sum(
        "demand_hours"
    ).over(season_window)
    return hourly_totals.select(
        "region",
        F.get(F.lit(SEASONS), "season_no").alias("season"),
        "local_hour",
        "demand_hours",
        mean.alias("avg_demand_mwh"),
        F.try_divide(mean, season_mean).alias("relative_demand"),
    )


def day_curves(
    local_df: DataFrame, value_col: str, hours: range = DAY_HOURS
) -> DataFrame:
    """Collect `value_col` by hour into a `curve` array per region and local day. Drop days missing any of `hours`."""
    points = [
        F.expr(f"max(CASE WHEN local_hour = {hour} THEN {value_col} END)")
        for hour in hours
    ]
    return (
        local_df.filter(F.col("local_hour").between(hours[0], hours[-1]))
        .groupBy("region", "local_day")
        .agg(F.array(*points).alias("curve"), F.count(value_col).alias("held"))
        .filter(F.col("held") == len(hours))
        .drop("held")
    )


def peak_hour_distribution(local_demand: DataFrame) -> DataFrame:
    """Count how often daily demand peaks at each local hour per region, using complete days only."""
    peak = F.array_max("curve")
    counts = (
        day_curves(local_demand, "demand_mwh")
        .groupBy(
            "region",
            _first_hour_with_value(F.col("curve"), peak, DAY_HOURS).alias("local_hour"),
        )
        .agg(F.count("*").alias("peak_days"), F.avg(peak).alias("avg_peak_mwh"))
    )
    day_share = F.col("peak_days") / F.sum("peak_days").over(
        Window.partitionBy("region")
    )
    return counts.select(
        "region",
        "local_hour",
        "peak_days",
        day_share.alias("day_share"),
        "avg_peak_mwh",
    )


def duck_curve_depth(local_hourly: DataFrame) -> DataFrame:
    """Return the midday minimum, evening peak and steepest evening ramp of net load per region and local day.

    Only days with every hour from midday to evening are included, so ramps are differences within a single day's curve.
    """
    first_hour = MIDDAY_HOURS[0]

    def get_net_loads(hours: Iterable[int]) -> list[Column]:
        return [F.col("curve")[hour - first_hour] for hour in hours]

    midday = F.array(get_net_loads(MIDDAY_HOURS))
    evening = F.array(get_net_loads(EVENING_HOURS))
    valley = F.array_min(midday)
    peak = F.array_max(evening)
    ramp_pairs = zip(
        get_net_loads(EVENING_HOURS), get_net_loads(hour - 1 for hour in EVENING_HOURS)
    )
    return day_curves(
        local_hourly, "net_load_mwh", range(first_hour, EVENING_HOURS.stop)
    ).select(
        "region",
        "local_day",
        _first_hour_with_value(midday, valley, MIDDAY_HOURS).alias("valley_hour"),
        valley.alias("valley_mwh"),
        _first_hour_with_value(evening, peak, EVENING_HOURS).alias("evening_hour"),
        peak.alias("evening_mwh"),
        (peak - valley).alias("depth_mwh"),
        F.greatest(*(current - previous for current, previous in ramp_pairs)).alias(
            "evening_ramp_mwh"
        ),
    )


def _first_hour_with_value(curve: Column, value: Column, hours: range) -> Column:
    """Return the earliest of `hours` at which `curve` equals `value`."""
    return (F.array_position(curve, value) - 1 + hours[0]).cast("int")
