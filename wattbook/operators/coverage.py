"""Coverage of the stored data: time span, gaps, per-region freshness and known regions."""

from datetime import timedelta

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from wattbook import policy
from wattbook.functions.clock import epoch_hour, hour_start, timestamp_literal
from wattbook.operators.masks import (
    MASK_HOURS,
    below,
    single_bit_mask,
    hour_bit,
    block_start,
    highest_bit,
    hour_masks,
)
from wattbook.operators.spans import HOUR, get_data_span
from wattbook.schemas import DATASETS, DEMAND, FUELMIX


def coverage(demand: DataFrame) -> DataFrame:
    """Return one row with the first and last demand hour and the number of distinct hours across all regions."""
    hours = demand.select("period_utc").distinct()
    return hours.agg(
        F.min("period_utc").alias("first_hour"),
        F.max("period_utc").alias("last_hour"),
        F.count("*").alias("hours_held"),
    )


def coverage_gaps(demand: DataFrame, fuelmix: DataFrame) -> DataFrame:
    """Return each maximal run of missing hours between two stored hours, per dataset and region.

    Only the hour bitmasks are sorted. A gap ends wherever a stored hour does not directly follow the previous one.
    """
    mask = F.col("held")
    block = F.col("block")
    bit_index = F.col("place")
    window = Window.partitionBy("dataset", "region").orderBy("block")
    blocks = hour_masks(
        _union_datasets(demand, fuelmix), "dataset", "region"
    ).withColumn("last_before_block", F.lag(block + highest_bit(mask)).over(window))
    is_contiguous = (mask == 2**MASK_HOURS - 1) & F.col(
        "last_before_block"
    ).eqNullSafe(block - 1)
    run_starts = mask.bitwiseAND(F.bitwise_not(F.shiftleft(mask, 1)))
    lower_bits = below(mask, bit_index)
    prev_stored_hour = F.when(
        lower_bits > 0, block + highest_bit(lower_bits)
    ).otherwise(F.col("last_before_block"))
    missing_hours = block + bit_index - prev_stored_hour - 1
    return (
        blocks.filter(~is_contiguous)
        .withColumn("place", F.explode(F.sequence(F.lit(0), F.lit(MASK_HOURS - 1))))
        .filter((F.getbit(run_starts, bit_index) == 1) & (missing_hours > 0))
        .select(
            "dataset",
            "region",
            hour_start(prev_stored_hour + 1).alias("gap_start"),
            hour_start(block + bit_index - 1).alias("gap_end"),
            missing_hours.alias("missing_hours"),
        )
    )


def gap_recovery(gaps: DataFrame, readings: DataFrame) -> DataFrame:
    """For each gap from `coverage_gaps`, count the hours with valid backlog readings and flag whether they fill it.

    Gaps are split into hour-bitmask blocks, which turns a range join into an equi-join.
    """
    start = epoch_hour("gap_start")
    end = epoch_hour("gap_end")
    block = F.col("block")
    blocks = F.sequence(block_start(start), end, F.lit(MASK_HOURS))
    gap_mask = single_bit_mask(
        F.least(end - block + 1, F.lit(MASK_HOURS))
    ) - single_bit_mask(F.greatest(start - block, F.lit(0)))
    recoverable_hours = F.coalesce(
        F.sum(F.bit_count(F.col("held").bitwiseAND(gap_mask))), F.lit(0)
    )
    return (
        gaps.withColumn("block", F.explode(blocks))
        .join(
            hour_masks(readings.filter("valid"), "dataset", "region"),
            ["dataset", "region", "block"],
            "left",
        )
        .groupBy(gaps.columns)
        .agg(recoverable_hours.alias("recoverable_hours"))
        .withColumn("closes", F.col("recoverable_hours") == F.col("missing_hours"))
    )


def region_freshness(
    demand: DataFrame,
    fuelmix: DataFrame,
    regions: DataFrame,
    overlap: timedelta = policy.REVISION_LOOKBACK,
) -> DataFrame:
    """Return each listed region's lag behind the latest demand hour. Past `overlap`, incremental loads leave a gap."""
    data_span = get_data_span(demand)
    high_watermark = (
        F.lit(None).cast("timestamp")
        if data_span.is_empty
        else timestamp_literal(data_span.last_hour)
    )
    # Spark uses a sort aggregate for max() on strings, so pre-aggregate to one row per fetch timestamp.
    latest = (
        _union_datasets(demand, fuelmix)
        .groupBy("region", "dataset", "fetched_at")
        .agg(F.max("period_utc").alias("period_utc"))
        .groupBy("region", "dataset")
        .agg(
            F.max("period_utc").alias("newest_hour"),
            F.max("fetched_at").alias("newest_fetch"),
        )
    )
    expected = regions.select(
        "region",
        F.explode(F.lit([dataset.name for dataset in DATASETS])).alias("dataset"),
    )
    lag_hours = epoch_hour(high_watermark) - epoch_hour("newest_hour")
    return expected.join(latest, ["region", "dataset"], "left").withColumns(
        {
            "hours_behind": lag_hours,
            "outside_overlap": lag_hours.isNull() | (lag_hours > overlap // HOUR),
        }
    )


def region_labels(
    demand: DataFrame, fuelmix: DataFrame, regions: DataFrame
) -> DataFrame:
    """Return every region that is listed or has data, with its labels and its hour counts in each table and in both."""
    hour = epoch_hour("period_utc")

    def dataset_mask(name: str) -> Column:
        return F.bit_or(F.when(F.col("dataset") == name, hour_bit(hour)))

    masks = {
        "demand_hours": dataset_mask(DEMAND.name),
        "fuel_hours": dataset_mask(FUELMIX.name),
        "matched_hours": dataset_mask(DEMAND.name).bitwiseAND(
            dataset_mask(FUELMIX.name)
        ),
    }
    hour_counts = (
        _union_datasets(demand, fuelmix)
        .groupBy("region", block_start(hour))
        .agg(*(F.bit_count(mask).alias(name) for name, mask in masks.items()))
        .groupBy("region")
        .agg(*(F.sum(name).alias(name) for name in masks))
    )
    labels = regions.select(
        "region", F.lit(True).alias("listed"), "place_name", "operator_name"
    )
    return labels.join(hour_counts, "region", "full_outer").fillna(
        {"listed": False, **dict.fromkeys(masks, 0)}
    )


def _union_datasets(demand: DataFrame, fuelmix: DataFrame) -> DataFrame:
    columns = ["region", "period_utc", "fetched_at"]
    return demand.select(F.lit(DEMAND.name).alias("dataset"), *columns).unionByName(
        fuelmix.select(F.lit(FUELMIX.name).alias("dataset"), *columns)
    )
