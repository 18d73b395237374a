"""Order-dependent calculations, partitioned into blocks so that a series of any length is distributed across tasks."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from wattbook.functions.clock import epoch_hour, hour_start

BLOCK_HOURS = 6
BLOCK_POSITIONS = 1024


def hourly_sums(df: DataFrame, *measures: str, block: int = BLOCK_HOURS) -> DataFrame:
    """Sum each measure per region and hour. `previous_<measure>` holds the sum exactly one hour earlier, or null.

    Each block of consecutive hours is pivoted into one row, and a block's last hour also counts as hour -1 of the next.
    A single hash aggregation therefore avoids a second shuffle and a sorted window.
    """

    def sum_by_offset(measure: str) -> Column:
        sums = ", ".join(
            f"sum({measure}) FILTER (WHERE _place = {offset})"
            for offset in range(-1, block)
        )
        return F.expr(f"array({sums})").alias(measure)

    hour = F.col("_hour")
    first_hour = F.col("_first_hour")
    offset = F.col("_place")
    block_sums = (
        df.withColumn("_hour", epoch_hour("period_utc"))
        .withColumn(
            "_first_hour",
            F.explode(F.sequence(hour - F.pmod(hour, block), hour + 1, F.lit(block))),
        )
        .withColumn("_place", hour - first_hour)
        .groupBy("region", first_hour)
        .agg(*map(sum_by_offset, measures))
    )
    hours = block_sums.withColumn(
        "_place", F.explode(F.sequence(F.lit(0), F.lit(block - 1)))
    ).select(
        "region",
        hour_start(first_hour + offset).alias("period_utc"),
        *(F.expr(f"{measure}[_place + 1] AS {measure}") for measure in measures),
        *(F.expr(f"{measure}[_place] AS previous_{measure}") for measure in measures),
    )
    return hours.dropna(how="all", subset=list(measures))


def with_exclusive_prefix_sum(
    df: DataFrame,
    keys: Sequence[str],
    position_column: str,
    value_column: str,
    output_column: str,
    block: int = BLOCK_POSITIONS,
) -> DataFrame:
    """Add the sum of `value_column` over rows with the same keys and a lower integer `position_column` (0 if none)."""

    def sum_preceding(column: str, order_by: str, *partition_by: str) -> Column:
        window = (
            Window.partitionBy(*partition_by)
            .orderBy(order_by)
            .rowsBetween(Window.unboundedPreceding, -1)
        )
        return F.coalesce(F.sum(column).over(window), F.lit(0))

    # A nullable `_block` would add an extra filter to one side of the join, so the two sides could not share an input.
    with_blocks = df.withColumn(
        "_block", F.coalesce(F.floor(F.col(position_column) / block), F.lit(0))
    )
    block_sums = with_blocks.groupBy(*keys, "_block").agg(
        F.sum(value_column).alias("_sum")
    )
    block_offsets = block_sums.select(
        *keys, "_block", sum_preceding("_sum", "_block", *keys).alias("_carried")
    )
    return (
        with_blocks.join(block_offsets, [*keys, "_block"])
        .withColumn(
            output_column,
            F.col("_carried")
            + sum_preceding(value_column, position_column, *keys, "_block"),
        )
        .drop("_block", "_carried")
    )
