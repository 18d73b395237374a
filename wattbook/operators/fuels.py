"""Generation by fuel: monthly mix, reporting coverage per region, and storage cycles."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from wattbook.functions.clock import (
    epoch_hour,
    format_month_key,
    timestamp_to_month_key,
)
from wattbook.functions.figures import pack_argmax_key
from wattbook.operators.masks import below, block_start, hour_masks
from wattbook.operators.metrics import consumed_energy, gross_generation
from wattbook.operators.series import prior_year_window
from wattbook.policy import STORAGE_FUELS


def monthly_mix(fuelmix: DataFrame) -> DataFrame:
    """Return each fuel's share of its region's monthly gross generation, with the year-over-year change.

    A fuel that was absent a year earlier is treated as having generated 0.
    """
    monthly_totals = (
        fuelmix.groupBy(
            "region", timestamp_to_month_key("period_utc").alias("month"), "fueltype"
        )
        .agg(
            F.sum(gross_generation()).alias("gross_mwh"),
            F.sum(consumed_energy()).alias("drawn_mwh"),
        )
        .repartition("region")
    )
    gross_sum = F.sum("gross_mwh")
    mix_pct = (
        F.try_divide("gross_mwh", gross_sum.over(Window.partitionBy("region", "month")))
        * 100
    )
    prior_year_gross = F.coalesce(
        gross_sum.over(prior_year_window("region", "fueltype")), F.lit(0)
    )
    prior_year_mix_pct = (
        F.try_divide(prior_year_gross, gross_sum.over(prior_year_window("region")))
        * 100
    )
    return monthly_totals.select(
        "region",
        format_month_key(F.col("month")).alias("month_utc"),
        "fueltype",
        "gross_mwh",
        "drawn_mwh",
        mix_pct.alias("mix_pct"),
        (mix_pct - prior_year_mix_pct).alias("mix_vs_yoy_pts"),
    )


def fuel_reporting_coverage(fuelmix: DataFrame) -> DataFrame:
    """Return the reporting range per region and fuel, and how many of the region's hours in that range lack the fuel.

    Each region's reported hours are indexed in order. The indexes of a fuel's first and last hour give its expected
    hour count, which avoids a cross join of fuels and hours.
    """
    preceding_blocks = (
        Window.partitionBy("region")
        .orderBy("block")
        .rowsBetween(Window.unboundedPreceding, -1)
    )
    preceding_hour_count = F.coalesce(
        F.sum(F.bit_count("held")).over(preceding_blocks), F.lit(0)
    )
    blocks = hour_masks(fuelmix, "region").withColumn(
        "held_before", preceding_hour_count
    )

    fuel_ranges = fuelmix.groupBy("region", "fueltype").agg(
        F.min("period_utc").alias("first_hour"),
        F.max("period_utc").alias("last_hour"),
        F.count("*").alias("hours_reported"),
    )
    boundary_hour = F.col("end")
    hour_index = F.col("held_before") + F.bit_count(
        below(F.col("held"), boundary_hour - F.col("block"))
    )
    return (
        fuel_ranges.withColumn(
            "end", F.explode(F.array(epoch_hour("first_hour"), epoch_hour("last_hour")))
        )
        .withColumn("block", block_start(boundary_hour))
        .join(blocks, ["region", "block"])
        .groupBy(fuel_ranges.columns)
        .agg(
            (F.max(hour_index) - F.min(hour_index) + 1 - F.col("hours_reported")).alias(
                "hours_missing"
            ),
            (F.min(hour_index) > 0).alias("added_later"),
        )
    )


def storage_cycles(
    local_fuelmix: DataFrame, storage_fuels: Sequence[str] = STORAGE_FUELS
) -> DataFrame:
    """Return energy charged and discharged per region, fuel and local day, with the earliest peak hour of each."""
    mwh = F.col("generation_mwh")
    local_hour = F.col("local_hour")

    def find_peak_hour(flow: Column) -> Column:
        return F.max_by(local_hour, F.when(flow > 0, pack_argmax_key(flow)))

    return (
        local_fuelmix.filter(F.col("fueltype").isin(*storage_fuels))
        .groupBy("region", "fueltype", "local_day")
        .agg(
            F.count("*").alias("hours_reported"),
            F.sum(consumed_energy(mwh)).alias("charged_mwh"),
            F.sum(gross_generation(mwh)).alias("discharged_mwh"),
            find_peak_hour(-mwh).alias("charge_hour"),
            find_peak_hour(mwh).alias("discharge_hour"),
        )
    )
