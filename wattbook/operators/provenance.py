"""Lineage of stored values, and impact analysis of a batch on published metrics."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from wattbook.functions.wire import parse_hour
from wattbook.operators.metrics import (
    HOUR_KEY,
    metric_columns,
    renewable_generation,
    gross_generation_as_double,
)
from wattbook.operators.ordered import hourly_sums
from wattbook.operators.revisions import arrival_order
from wattbook.operators.sieve import adjacent_hours_prefilter
from wattbook.operators.validation import READING_KEY

_METRICS = ("renewable_share", "net_load_mwh", "ramp_mwh_per_h")


def join_source_readings(stored: DataFrame, readings: DataFrame) -> DataFrame:
    """Join long-form stored rows to their source bronze readings on the reading key and `fetched_at`.

    The hint forces a sort-merge join: Spark estimates size from the compressed files and would otherwise broadcast
    millions of readings.
    """
    join_key = [*READING_KEY, "fetched_at"]
    sources = (
        readings.filter("valid")
        .groupBy(join_key)
        .agg(F.max(F.struct(*arrival_order(readings), "mwh")).alias("it"))
    )
    return stored.join(sources.hint("merge"), join_key).select(
        "dataset",
        *HOUR_KEY,
        "kind",
        "it.file_name",
        F.col("it.position").alias("row_index"),
        F.col("mwh").alias("stored_mwh"),
        F.col("it.mwh").alias("bronze_mwh"),
        (F.col("mwh") == F.col("it.mwh")).alias("matches"),
    )


def revision_impact_prefilter(feed: DataFrame) -> Column:
    """Return a predicate matching every stored row that `revision_impact` needs for `feed`, with few false positives.

    An hour's metrics can change only if the feed has a row for that hour or the previous one.
    """
    return adjacent_hours_prefilter(
        feed.select(
            F.col("respondent").alias("region"),
            parse_hour(F.col("period")).alias("period_utc"),
        )
    )


def revision_impact(merged_demand: DataFrame, merged_fuelmix: DataFrame) -> DataFrame:
    """Return the metric rows added or changed by the demand and fuel mix merges, with their old and new values.

    Each merged row carries both the stored and the new value, so one aggregation computes both states.
    """
    was_stored = F.isnotnull("stored_mwh")
    demand = merged_demand.selectExpr(
        *HOUR_KEY, "demand_mwh", "stored_mwh AS old_demand_mwh"
    )
    generation = merged_fuelmix.select(
        *HOUR_KEY,
        gross_generation_as_double().alias("total"),
        renewable_generation().alias("renewable"),
        F.when(was_stored, gross_generation_as_double("stored_mwh")).alias("old_total"),
        F.when(was_stored, renewable_generation("stored_mwh")).alias("old_renewable"),
    )
    combined = demand.unionByName(generation, allowMissingColumns=True)
    sums = hourly_sums(
        combined, *(name for name in combined.columns if name not in HOUR_KEY)
    )
    old_metrics = [f"old_{metric}" for metric in _METRICS]
    is_unchanged = F.expr(
        " AND ".join(f"{new} <=> {old}" for new, old in zip(_METRICS, old_metrics))
    )
    impact = F.when(F.isnull("old_net_load_mwh"), "added").otherwise("changed")
    return (
        sums.select(*HOUR_KEY, *metric_columns(), *metric_columns("old_"))
        .filter(~is_unchanged)
        .select(*HOUR_KEY, *_METRICS, impact.alias("impact"), *old_metrics)
    )
