"""Day-ahead forecasts of demand and renewable share, backtested on the latest week.

Each is a single linear model for all regions, using features independent of region size. Features come from the same
hour of previous days, so a window contains at most one row per calendar day and never uses the last 24 hours.
"""

from datetime import timedelta

from pyspark.sql import Column, DataFrame, Window, WindowSpec
from pyspark.sql import functions as F

from wattbook import policy
from wattbook.functions.clock import (
    to_utc_date,
    hour_of_day,
    timestamp_literal,
    shift_hours,
)
from wattbook.functions.figures import BASIS_POINTS_PER_UNIT, to_basis_points
from wattbook.models.regression import fit_linear
from wattbook.operators.regions import with_local_time
from wattbook.operators.spans import HOUR, Span
from wattbook.sources.scratch import materialize

TEST_DAYS = 7
LEAD = timedelta(hours=24)

# Lookback for the demand lag features: one week plus one day.
DEMAND_DAYS = 8

# The share model uses the last two days plus rolling means over one week and four weeks.
SHARE_MEAN_DAYS = (7, 28)


def demand_backtest(
    demand: DataFrame,
    regions: DataFrame,
    data_span: Span,
    max_log_change: float = policy.MAX_PLAUSIBLE_LOG_CHANGE,
) -> DataFrame:
    """Return forecasts for the listed regions' latest week, with the actual and previous-day demand.

    Hours whose day-over-day log change reaches `max_log_change` are still forecast but are excluded from training.
    Pass `math.inf` to train on every hour.
    """
    test_span = data_span.last_days(TEST_DAYS)
    usable = filter_usable_demand(demand)
    scored = _forecast_demand(usable, usable, regions, test_span, max_log_change)
    return scored.select(
        "region",
        "period_utc",
        F.col("demand_mwh").alias("actual_mwh"),
        "naive_mwh",
        "predicted_mwh",
    )


def demand_outlook(
    demand: DataFrame,
    regions: DataFrame,
    data_span: Span,
    max_log_change: float = policy.MAX_PLAUSIBLE_LOG_CHANGE,
) -> DataFrame:
    """Forecast the 24 hours after the latest stored hour, where the same hour of the previous day is available."""
    usable = filter_usable_demand(demand)
    future = usable.filter(data_span.last_days(1).holds).select(
        "region", shift_hours("period_utc", 24).alias("period_utc")
    )
    timeline = usable.unionByName(future, allowMissingColumns=True)
    scored = _forecast_demand(
        usable,
        timeline,
        regions,
        Span(data_span.end, data_span.end + LEAD),
        max_log_change,
    )
    return scored.select("region", "period_utc", "naive_mwh", "predicted_mwh")


def share_backtest(hours: DataFrame, data_span: Span) -> DataFrame:
    """Return forecasts for the latest week, with the actual share and the region's mean share before that week."""
    test_span = data_span.last_days(TEST_DAYS)
    shares = hours.filter(F.isnotnull("renewable_share")).select(
        "region", "period_utc", "renewable_share"
    )
    shares = materialize(shares, "shares")

    feature_cols = ["two_days_back", *(f"mean_of_{days}" for days in SHARE_MEAN_DAYS)]
    change = F.col("renewable_share") - F.col("day_before")
    predicted_change = fit_linear(
        _share_features(shares.filter(_before_training_cutoff(test_span))),
        feature_cols,
        change,
    )

    baselines = (
        shares.filter(F.col("period_utc") < timestamp_literal(test_span.start))
        .groupBy("region")
        .agg(
            (F.sum(to_basis_points()) / (F.count("*") * BASIS_POINTS_PER_UNIT)).alias(
                "baseline_share"
            )
        )
    )
    scored = _share_features(
        shares.filter(_with_lookback(test_span, max(SHARE_MEAN_DAYS)))
    ).filter(test_span.holds)
    return scored.join(baselines, "region").select(
        "region",
        "period_utc",
        F.col("renewable_share").alias("actual_share"),
        "baseline_share",
        F.greatest(
            F.lit(0.0), F.least(F.lit(1.0), F.col("day_before") + predicted_change)
        ).alias("predicted_share"),
    )


def filter_usable_demand(demand: DataFrame) -> DataFrame:
    return demand.filter(F.col("demand_mwh").between(1, policy.EXTREME_MWH)).select(
        "region", "period_utc", "demand_mwh"
    )


def _forecast_demand(
    history: DataFrame,
    timeline: DataFrame,
    regions: DataFrame,
    target: Span,
    max_log_change: float,
) -> DataFrame:
    """Fit the day-over-day log change on `history` and predict the hours of `timeline` within `target`."""
    feature_cols = [
        *(f"day_{lag}" for lag in range(2, DEMAND_DAYS + 1)),
        *(f"weekday_{day}" for day in range(6)),
    ]
    change = F.log(F.col("demand_mwh") / F.col("naive_mwh"))
    training = _demand_features(
        history.filter(_before_training_cutoff(target)), regions, max_log_change
    )
    predicted_change = fit_linear(
        training.filter(F.abs(change) < max_log_change), feature_cols, change
    )
    scored = _demand_features(
        timeline.filter(_with_lookback(target, DEMAND_DAYS)), regions, max_log_change
    ).filter(target.holds)
    return scored.withColumn(
        "predicted_mwh", F.col("naive_mwh") * F.exp(predicted_change)
    )


def _demand_features(
    demand: DataFrame, regions: DataFrame, max_log_change: float
) -> DataFrame:
    def log_ratio(lag: int) -> Column:
        change = F.log(F.col(f"back_{lag}") / F.col("back_1"))
        return F.when(F.abs(change) < max_log_change, change).otherwise(0.0)

    lag_cols = {
        f"back_{lag}": _lag_days("demand_mwh", lag) for lag in range(1, DEMAND_DAYS + 1)
    }
    features = {
        "naive_mwh": F.col("back_1"),
        **{f"day_{lag}": log_ratio(lag) for lag in range(2, DEMAND_DAYS + 1)},
        **{
            f"weekday_{day}": (F.weekday("local_day") == day).cast("double")
            for day in range(6)
        },
    }
    local_demand = _with_day_and_hour(with_local_time(demand, regions))
    return (
        local_demand.withColumns(lag_cols)
        .filter(F.isnotnull("back_1"))
        .withColumns(features)
    )


def _share_features(shares: DataFrame) -> DataFrame:
    def rolling_mean(days: int) -> Column:
        # Subtract cumulative sums so the cost is independent of the window length.
        to_end, before_start = (
            _same_hour_window().rangeBetween(Window.unboundedPreceding, -lag)
            for lag in (1, days + 1)
        )
        total_bps = F.sum("steps").over(to_end) - F.coalesce(
            F.sum("steps").over(before_start), F.lit(0)
        )
        return F.try_divide(
            total_bps,
            (F.count("steps").over(to_end) - F.count("steps").over(before_start))
            * BASIS_POINTS_PER_UNIT,
        )

    day_before = _lag_days("renewable_share", 1)
    features = {
        "day_before": day_before,
        "two_days_back": F.coalesce(
            _lag_days("renewable_share", 2) - day_before, F.lit(0.0)
        ),
        **{
            f"mean_of_{days}": rolling_mean(days) - day_before
            for days in SHARE_MEAN_DAYS
        },
    }
    return (
        _with_day_and_hour(shares)
        .withColumn("steps", to_basis_points())
        .withColumns(features)
        .filter(F.isnotnull("day_before"))
    )


def _with_day_and_hour(df: DataFrame) -> DataFrame:
    return df.withColumns(
        {
            "hour": hour_of_day("period_utc"),
            "day": F.unix_date(to_utc_date("period_utc")),
        }
    )


def _same_hour_window() -> WindowSpec:
    return Window.partitionBy("region", "hour").orderBy("day")


def _lag_days(column: str, days: int) -> Column:
    """Return the value at the same hour `days` days earlier, or null if that day or any day in between is missing."""
    is_contiguous = F.lag("day", days).over(_same_hour_window()) == F.col("day") - days
    return F.when(is_contiguous, F.lag(column, days).over(_same_hour_window()))


def _before_training_cutoff(target: Span) -> Column:
    """Match rows at least a day before the first target hour, to prevent data leakage through the model weights."""
    return Span(None, target.start - LEAD + HOUR).holds


def _with_lookback(target: Span, days: int) -> Column:
    return Span(target.start - timedelta(days=days), target.end).holds
