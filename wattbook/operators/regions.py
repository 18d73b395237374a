"""Joins with the regions lookup table.

The table grows with the data, so it has no broadcast hint. Spark broadcasts it while it is under the session's
threshold and otherwise uses a shuffle join, splitting the partitions of skewed regions.
"""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from wattbook.functions.clock import to_utc_date, hour_of_day, shift_hours


def filter_listed_regions(
    df: DataFrame, regions: DataFrame, region_col: str = "region"
) -> DataFrame:
    """Keep rows whose region is in `regions`. Apply after aggregating, so a shuffle join moves only the aggregates."""
    region_keys = regions.select(F.col("region").alias("_listed"))
    return df.join(region_keys, F.col(region_col) == F.col("_listed"), "left_semi")


def with_local_time(df: DataFrame, regions: DataFrame) -> DataFrame:
    """Add `local_day` and `local_hour` to hourly rows, dropping rows whose region is not in `regions`."""
    local_time = shift_hours("period_utc", F.col("utc_offset_hours"))
    return (
        df.join(regions.select("region", "utc_offset_hours"), "region")
        .withColumns(
            {
                "local_day": to_utc_date(local_time),
                "local_hour": hour_of_day(local_time),
            }
        )
        .drop("utc_offset_hours")
    )
