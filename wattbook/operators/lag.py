"""Revision lag: how long after an hour the source revises its values.

A key has one *version* per fetch timestamp. Each version after the first is a *refetch*, and also a *revision* if its
value differs from the previous version.
"""

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from wattbook.functions.clock import epoch_hour
from wattbook.functions.wire import parse_hour, with_columns_evaluated_once
from wattbook.operators.validation import READING_KEY, parse_feed_readings

HOT_KEY_MIN_ROWS = 100_000

# Expected number of sampled rows for a value exactly at the heavy-hitter threshold.
_SAMPLED_AT_THRESHOLD = 100


def revision_lag(
    feed: DataFrame, hot_key_min_rows: int = HOT_KEY_MIN_ROWS
) -> DataFrame:
    """Count refetches and revisions in raw feed rows, grouped by the age of the hour when it was refetched.

    Most keys have only a few versions and are compared in a single window. Keys with at least `hot_key_min_rows` rows
    (estimated from a sample) take a two-stage path that avoids sorting a whole key in one task. Both paths produce the
    same counts.
    """
    regular_readings, hot_readings = split_hot_keys(feed, hot_key_min_rows)
    changes = _version_changes(regular_readings).unionByName(
        _version_changes_by_minute(hot_readings)
    )
    age = F.col("age")
    band = (
        F.when(age <= 24, "within_24h")
        .when(age <= 48, "within_48h")
        .when(age > 48, "later")
        .otherwise("unknown")
    )
    fetch_hour = epoch_hour(parse_hour(F.substring("fetched_at", 1, 13)))
    return (
        with_columns_evaluated_once(
            changes.filter(F.col("refetches") > 0),
            age=fetch_hour - epoch_hour("period_utc"),
        )
        .groupBy("dataset", band.alias("age_band"))
        .agg(
            F.sum("refetches").alias("refetches"),
            F.sum("revisions").alias("revisions"),
            F.max("max_change").alias("max_change_mwh"),
        )
    )


def find_heavy_hitters(
    df: DataFrame, value: Column, min_rows: int, limit: int = 1000
) -> list:
    """Sample `df` to find values with roughly `min_rows` rows or more, so those rows can be handled separately.

    Only the `limit` most frequent are returned; any value cut off accounts for less than 1/`limit` of the rows.
    """
    fraction = min(1.0, _SAMPLED_AT_THRESHOLD / min_rows)
    counts = df.sample(fraction, seed=0).groupBy(value.alias("value")).count()
    heavy_hitters = (
        counts.filter(F.col("count") >= min_rows * fraction)
        .orderBy(F.desc("count"))
        .take(limit)
    )
    return [row.value for row in heavy_hitters]


def split_hot_keys(
    feed: DataFrame, hot_key_min_rows: int
) -> tuple[DataFrame, DataFrame]:
    """Split the feed's valid readings into regular keys and hot keys (roughly `hot_key_min_rows` rows or more)."""
    key_hash = F.xxhash64("dataset", "respondent", "period", "kind")
    is_hot = key_hash.isin(find_heavy_hitters(feed, key_hash, hot_key_min_rows))
    return parse_feed_readings(feed.filter(~is_hot)).filter(
        "valid"
    ), parse_feed_readings(feed.filter(is_hot)).filter("valid")


def versions_by_minute(readings: DataFrame) -> DataFrame:
    """Deduplicate to the last value per key and fetch timestamp, and add the fetch `minute`."""
    versions = readings.groupBy(*READING_KEY, "fetched_at").agg(
        F.max_by("mwh", "position").alias("mwh")
    )
    return versions.withColumn("minute", F.substring("fetched_at", 1, 16))


def _version_changes(readings: DataFrame) -> DataFrame:
    """Return one row per key and version, compared with the previous version.

    Spark compares whole rows only when the first sort column ties, so the key hash comes first.
    """
    hashed = readings.withColumn("key_hash", F.hash(*READING_KEY))
    ordered_window = Window.partitionBy("key_hash", *READING_KEY).orderBy(
        "fetched_at", "position"
    )
    is_superseded = (
        F.lead("fetched_at").over(ordered_window).eqNullSafe(F.col("fetched_at"))
    )
    versions = hashed.withColumn("superseded", is_superseded).filter(
        ~F.col("superseded")
    )
    change = F.abs(F.col("mwh") - F.lag("mwh").over(ordered_window))
    return versions.withColumn("change", change).select(
        *READING_KEY, "fetched_at", *_revision_measures(F.col("change"))
    )


def _version_changes_by_minute(readings: DataFrame) -> DataFrame:
    """Compare consecutive versions in two stages: within each fetch minute, then across minute boundaries."""
    versions = versions_by_minute(readings)
    minute_window = Window.partitionBy(*READING_KEY, "minute").orderBy("fetched_at")
    change = F.abs(F.col("mwh") - F.lag("mwh").over(minute_window))
    minute_stats = (
        versions.withColumns(
            {"change": change, "place": F.row_number().over(minute_window)}
        )
        .groupBy(*READING_KEY, "minute")
        .agg(
            F.min_by("mwh", "place").alias("opening"),
            F.max_by("mwh", "place").alias("closing"),
            F.struct(
                F.count("change").alias("refetches"),
                F.count_if(F.col("change") > 0).alias("revisions"),
                F.max("change").alias("max_change"),
            ).alias("inside"),
        )
    )
    boundary_change = F.abs(
        F.col("opening")
        - F.lag("closing").over(Window.partitionBy(*READING_KEY).orderBy("minute"))
    )
    return minute_stats.withColumn("change", boundary_change).select(
        *READING_KEY,
        F.col("minute").alias("fetched_at"),
        F.inline(F.array("inside", F.struct(*_revision_measures(F.col("change"))))),
    )


def _revision_measures(change: Column) -> list[Column]:
    return [
        change.isNotNull().cast("long").alias("refetches"),
        (change > 0).eqNullSafe(True).cast("long").alias("revisions"),
        change.alias("max_change"),
    ]
