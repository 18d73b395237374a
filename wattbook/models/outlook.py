"""Week-ahead demand forecast and its evaluation against actuals.

A single linear model covers all regions. It predicts an hour's log deviation from the median for the same hour of day
over the four weeks before the origin, which makes it independent of region size and robust to meter errors. Every
earlier week in the history is a training sample, with its own start as the origin.
"""

from collections.abc import Callable
from datetime import datetime

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from wattbook import policy
from wattbook.functions.clock import epoch_hour, hour_start, timestamp_literal
from wattbook.models.forecasts import filter_usable_demand
from wattbook.models.regression import fit_linear
from wattbook.operators.metrics import HOUR_KEY
from wattbook.schemas import DEMAND_OUTLOOK

WEEK_HOURS = 168
LOOKBACK_WEEKS = 4

_SERIES = ["region", "first_lead"]


def forecast_week_ahead(
    demand: DataFrame,
    regions: DataFrame,
    origin: datetime,
    max_log_change: float = policy.MAX_PLAUSIBLE_LOG_CHANGE,
) -> DataFrame:
    """Forecast the 168 hours after `origin` for the listed regions, skipping hours of day with no usable history.

    `naive_mwh` is the latest usable demand at that hour of day. If it is over four weeks old, it is used as the
    prediction. Hours that deviate from their median by `max_log_change` or more are excluded from features and labels.
    """
    origin_hour = epoch_hour(timestamp_literal(origin))
    day = F.col("day")
    hour_offset = epoch_hour("period_utc") - origin_hour - 1
    history = filter_usable_demand(
        demand.filter(F.col("period_utc") <= timestamp_literal(origin))
    ).select(
        "region",
        (F.pmod(hour_offset, 24) + 1).alias("first_lead"),
        F.floor(hour_offset / 24).alias("day"),
        "demand_mwh",
    )
    log_values = F.sort_array(
        F.collect_list(F.struct(day, F.log("demand_mwh").alias("log")))
    )
    weeks = history.groupBy(*_SERIES, F.floor(day / 7).alias("week")).agg(
        log_values.alias("values")
    )
    lookback = (
        Window.partitionBy(_SERIES).orderBy("week").rangeBetween(-LOOKBACK_WEEKS, -1)
    )
    training_weeks = weeks.withColumn(
        "past", F.flatten(F.collect_list("values").over(lookback))
    )
    recent = history.filter(day >= -7 * LOOKBACK_WEEKS)
    forecast_week = (
        recent.groupBy(_SERIES)
        .agg(log_values.alias("past"))
        .withColumn("week", F.lit(0))
    )

    def with_weekday_and_stats(samples: DataFrame) -> DataFrame:
        local_day = F.floor(
            (origin_hour + F.col("first_lead") + F.col("utc_offset_hours")) / 24
        )
        with_offset = samples.join(
            regions.select("region", "utc_offset_hours"), "region"
        )
        weekday = F.weekday(F.date_from_unix_date(local_day.cast("int")))
        return _with_history_stats(
            with_offset.withColumn("weekday", weekday), max_log_change
        )

    features = _build_features()
    training = (
        with_weekday_and_stats(training_weeks)
        .select("*", F.inline("values"))
        .withColumn("day", F.pmod(day, 7))
    )
    change = F.col("log") - F.col("median")
    predicted = fit_linear(
        training.filter(F.abs(change) < max_log_change).withColumns(features),
        list(features),
        change,
    )

    latest = history.groupBy(_SERIES).agg(
        F.max_by("demand_mwh", day).alias("naive_mwh")
    )
    series = latest.join(regions, "region", "left_semi").join(
        with_weekday_and_stats(forecast_week), _SERIES, "left"
    )
    future = series.withColumn(
        "day", F.explode(F.sequence(F.lit(0), F.lit(6)))
    ).withColumns(features)
    clipped = F.greatest(
        F.least(predicted, F.lit(max_log_change)), F.lit(-max_log_change)
    )
    lead = F.col("first_lead") + 24 * day
    forecast_cols = {
        "origin": timestamp_literal(origin),
        "period_utc": hour_start(origin_hour + lead),
        "lead_hours": lead.cast("int"),
        "predicted_mwh": F.coalesce(F.exp(F.col("median") + clipped), "naive_mwh"),
    }
    return future.withColumns(forecast_cols).select(DEMAND_OUTLOOK.columns)


def scorecard(forecast: DataFrame, demand: DataFrame) -> DataFrame:
    """Add `actual_mwh` and the model and naive absolute percentage errors, all null if there is no usable actual."""

    def error_pct(forecast_col: str) -> Column:
        return (
            F.abs(F.col(forecast_col) - F.col("demand_mwh")) / F.col("demand_mwh") * 100
        )

    return forecast.join(filter_usable_demand(demand), HOUR_KEY, "left").select(
        *(column for column in DEMAND_OUTLOOK.columns if column != "origin"),
        F.col("demand_mwh").alias("actual_mwh"),
        error_pct("predicted_mwh").alias("error_pct"),
        error_pct("naive_mwh").alias("naive_error_pct"),
    )


def _with_history_stats(samples: DataFrame, max_log_change: float) -> DataFrame:
    """Add the `median` of each sample's `past` days and statistics of their deviations from it, excluding outliers.

    The statistics are the last-day and last-week means, plus `sums` and `counts` per day of the week. Higher-order
    functions are slow in Spark, so the history is aggregated once per sample rather than for each of its seven days.
    """

    def array_sum(logs: Column) -> Column:
        return F.aggregate(logs, F.lit(0.0), lambda acc, log: acc + log)

    def array_mean(logs: Column) -> Column:
        return array_sum(logs) / F.greatest(F.size(logs), F.lit(1))

    def deviations(day_filter: Callable[[Column], Column]) -> Column:
        return F.transform(
            F.filter("past", lambda value: day_filter(value["day"]))["log"],
            lambda log: log - median,
        )

    median = F.col("median")
    week_start = 7 * F.col("week")
    median_expr = F.sort_array("past.log")[F.shiftright(F.size("past"), 1)]
    with_median = samples.filter(F.size("past") > 0).withColumn("median", median_expr)
    inliers = with_median.withColumn(
        "past",
        F.filter("past", lambda value: F.abs(value["log"] - median) < max_log_change),
    )
    deviation_cols = {
        "last_day": deviations(lambda day: day == week_start - 1),
        "last_week": deviations(lambda day: day >= week_start - 7),
        "by_day": F.transform(
            F.sequence(F.lit(0), F.lit(6)),
            lambda offset: deviations(lambda day: F.pmod(day, 7) == offset),
        ),
    }
    stats = {
        "last_day_mean": array_mean(F.col("last_day")),
        "last_week_mean": array_mean(F.col("last_week")),
        "sums": F.transform("by_day", array_sum),
        "counts": F.transform("by_day", lambda logs: F.size(logs)),
    }
    return (
        inliers.withColumns(deviation_cols)
        .withColumns(stats)
        .drop("past", *deviation_cols)
    )


def _build_features() -> dict[str, Column]:
    """Build features for a sample's zero-based forecast `day`: historical means and the one-hot local weekday.

    The last-day mean decays with lead time.
    """

    def mean_deviation(day_filter: Callable[[int], Column]) -> Column:
        def sum_matching_days(array_col: str) -> Column:
            return sum(
                F.when(day_filter(offset), F.col(array_col)[offset]).otherwise(0)
                for offset in range(7)
            )

        return sum_matching_days("sums") / F.greatest(
            sum_matching_days("counts"), F.lit(1)
        )

    def weekday(offset: Column | int) -> Column:
        return F.pmod(F.col("weekday") + offset, 7)

    day = F.col("day")
    return {
        "last_day": F.col("last_day_mean") / (day + 1),
        "last_week": F.col("last_week_mean"),
        "all_weeks": mean_deviation(lambda offset: F.lit(True)),
        "same_weekday": mean_deviation(lambda offset: day == offset),
        "same_kind_of_day": mean_deviation(
            lambda offset: (weekday(offset) < 5) == (weekday(day) < 5)
        ),
        **{
            f"weekday_{index}": (weekday(day) == index).cast("double")
            for index in range(6)
        },
    }
