"""Detect unit and meter errors relative to each region's own demand level, which a fixed threshold cannot do."""

from itertools import count, takewhile

import pandas as pd
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from wattbook.functions.clock import hour_of_day

# For magnitudes up to _SAFE_VALUE, rounding errors in the mean and standard deviation stay far below _MARGIN times the
# standard deviation.
_SAFE_VALUE = 2.0**31
_MARGIN = 0.01


def screen_outliers(demand: DataFrame, num_stddevs: int = 4) -> DataFrame:
    """Return the rows removed by iterative sigma clipping per region and UTC hour of day, with their `round_no`.

    A large error inflates the standard deviation enough to mask smaller ones, so clipping repeats until nothing is
    removed. A group has at most one row per calendar day regardless of table size, so each converges independently
    after one shuffle. A loop over the whole table would rescan it until the slowest group converged.

    Most groups have no outliers, as their mean, standard deviation, min and max show. Only the remaining groups are
    clipped, using exact arithmetic.
    """

    def sigma_clip(sorted_values: list[int]) -> list[dict]:
        # Test n^2 * (x - mean)^2 > k^2 * n^2 * variance in arbitrary-precision integers. The values are sorted, so
        # outliers can only be at either end.
        remaining, outliers = range(len(sorted_values)), []
        total, sum_squares = sum(sorted_values), sum(
            value * value for value in sorted_values
        )
        for round_no in count(1):
            n = len(remaining)
            threshold = num_stddevs**2 * (n * sum_squares - total * total)
            lower_tail, upper_tail = (
                list(
                    takewhile(
                        lambda index: (n * sorted_values[index] - total) ** 2
                        > threshold,
                        indexes,
                    )
                )
                for indexes in (remaining, reversed(remaining))
            )
            if not lower_tail and not upper_tail:
                return outliers
            for index in lower_tail + upper_tail:
                total, sum_squares = (
                    total - sorted_values[index],
                    sum_squares - sorted_values[index] ** 2,
                )
                outliers.append({"place": index, "round_no": round_no})
            remaining = remaining[len(lower_tail) : n - len(upper_tail)]

    @F.pandas_udf("array<struct<place: int, round_no: int>>")
    def sigma_clip_udf(groups: pd.Series) -> pd.Series:
        return groups.map(lambda values: sigma_clip(values.tolist()))

    if num_stddevs < 1:
        raise ValueError("deviations must be at least 1")
    groups = demand.groupBy("region", hour_of_day("period_utc")).agg(
        F.sort_array(F.collect_list(F.struct("demand_mwh", "period_utc"))).alias(
            "days"
        ),
        _may_have_outlier(F.col("demand_mwh").cast("double"), num_stddevs).alias(
            "suspect"
        ),
    )
    reading = F.get("days", "place")
    outliers = groups.where("suspect").select(
        "region", "days", F.inline(sigma_clip_udf("days.demand_mwh"))
    )
    return outliers.select(
        "region",
        reading["period_utc"].alias("period_utc"),
        reading["demand_mwh"].alias("demand_mwh"),
        "round_no",
    )


def _may_have_outlier(value: Column, num_stddevs: int) -> Column:
    """Return an aggregate that is false only if all values are within `num_stddevs` standard deviations of the mean."""
    min_value = F.min(value)
    max_value = F.max(value)
    mean = F.avg(value)
    exceeds_threshold = F.greatest(max_value - mean, mean - min_value) > (
        1 - _MARGIN
    ) * num_stddevs * F.stddev_pop(value)
    return exceeds_threshold | (F.greatest(max_value, -min_value) > _SAFE_VALUE)
