"""Approximate percentiles and distinct counts using mergeable sketches, which avoid shuffling raw rows."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

LOAD_PERCENTILES = (1, 5, 25, 50, 75, 95, 99)
RAMP_PERCENTILES = (5, 25, 50, 75, 95)

# Percentile rank error is at most 1 / RANK_ACCURACY. 2 ** 14 HyperLogLog registers give about 0.8% relative error.
RANK_ACCURACY = 1000
REGISTER_BITS = 14


def load_duration(
    demand: DataFrame, percentiles: Sequence[int] = LOAD_PERCENTILES
) -> DataFrame:
    """Return approximate demand percentiles per region, from base load to peak load."""
    return _approx_percentiles(demand, "region", "demand_mwh", percentiles).toDF(
        "region", "percentile", "demand_hours", "demand_mwh"
    )


def ramp_percentiles(
    local_metrics: DataFrame, percentiles: Sequence[int] = RAMP_PERCENTILES
) -> DataFrame:
    """Return approximate ramp percentiles per local hour across all regions."""
    return _approx_percentiles(
        local_metrics, "local_hour", "ramp_mwh_per_h", percentiles
    ).toDF("local_hour", "percentile", "ramp_hours", "ramp_mwh")


def feed_coverage(df: DataFrame) -> DataFrame:
    """Return the row count and approximate distinct hour and key counts per region of an unvalidated backlog."""
    return (
        df.dropna(subset=["respondent", "period", "kind"])
        .groupBy("respondent")
        .agg(
            F.count("*").alias("feed_rows"),
            _approx_distinct_count("period").alias("distinct_periods"),
            _approx_distinct_count("period", "kind").alias("distinct_keys"),
        )
    )


def _approx_percentiles(
    df: DataFrame, key_col: str, value_col: str, percentiles: Sequence[int]
) -> DataFrame:
    levels = F.percentile_approx(
        value_col, [percentile / 100 for percentile in percentiles], RANK_ACCURACY
    )
    summary = (
        df.filter(F.isnotnull(value_col))
        .groupBy(key_col)
        .agg(F.count("*").alias("rows"), levels.alias("levels"))
    )
    pairs = F.explode(F.map_from_arrays(F.lit(list(percentiles)), "levels")).alias(
        "percentile", "level"
    )
    return summary.select(key_col, "rows", pairs).select(
        key_col, "percentile", "rows", "level"
    )


def _approx_distinct_count(*columns: str) -> Column:
    """Estimate a distinct count with HyperLogLog. The self-union makes the estimate independent of row order."""
    sketch = F.hll_sketch_agg(F.xxhash64(*columns), REGISTER_BITS)
    return F.hll_sketch_estimate(F.hll_union(sketch, sketch))
