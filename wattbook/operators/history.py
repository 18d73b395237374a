"""Revision history (SCD Type 2): every value the source reported for an hour, with its validity range in fetch time."""

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from wattbook.operators.lag import HOT_KEY_MIN_ROWS, split_hot_keys, versions_by_minute
from wattbook.operators.validation import READING_KEY
from wattbook.schemas import REVISION_HISTORY


def revision_history(
    feed: DataFrame, hot_key_min_rows: int = HOT_KEY_MIN_ROWS
) -> DataFrame:
    """Return one row per key and run of consecutive fetches with the same value. The last run has a null `valid_to`.

    To limit skew, keys with at least `hot_key_min_rows` rows (estimated from a sample) are partitioned by fetch minute,
    and only each minute's first and last run are merged in a single task. Both paths produce the same rows.
    """
    regular_readings, hot_readings = split_hot_keys(feed, hot_key_min_rows)
    hashed = regular_readings.withColumn("key_hash", F.hash(*READING_KEY))
    ordered_window = Window.partitionBy("key_hash", *READING_KEY).orderBy(
        "fetched_at", "position"
    )
    is_superseded = (
        F.lead("fetched_at").over(ordered_window).eqNullSafe(F.col("fetched_at"))
    )
    regular_runs = _collapse_equal_versions(
        hashed.withColumn("superseded", is_superseded).filter(~F.col("superseded")),
        "key_hash",
    )
    hot_runs = _merge_runs_across_minutes(
        _collapse_equal_versions(versions_by_minute(hot_readings), "minute")
    )
    return regular_runs.select(REVISION_HISTORY.columns).unionByName(hot_runs)


def snapshot_as_of(history: DataFrame, as_of: str) -> DataFrame:
    """Return each key's value as of the given fetch timestamp (inclusive), for reproducing earlier results."""
    return history.filter(
        (F.col("valid_from") <= as_of)
        & (F.isnull("valid_to") | (F.col("valid_to") > as_of))
    )


def _collapse_equal_versions(versions: DataFrame, partition_column: str) -> DataFrame:
    """Collapse consecutive versions with equal values into runs, numbered from 1 per key and `partition_column`."""
    partition_window = Window.partitionBy(partition_column, *READING_KEY)
    ordered_window = partition_window.orderBy("fetched_at")
    numbered = versions.withColumns(
        {
            "place": F.row_number().over(ordered_window),
            "opens": ~F.lag("mwh").over(ordered_window).eqNullSafe(F.col("mwh")),
            "end": F.count("*").over(partition_window) + 1,
        }
    )
    return numbered.filter("opens").select(
        *READING_KEY,
        partition_column,
        F.row_number().over(ordered_window).alias("version_no"),
        "mwh",
        F.col("fetched_at").alias("valid_from"),
        F.lead("fetched_at").over(ordered_window).alias("valid_to"),
        (
            F.coalesce(F.lead("place").over(ordered_window), "end") - F.col("place")
        ).alias("fetches"),
    )


def _merge_runs_across_minutes(runs: DataFrame) -> DataFrame:
    """Merge each minute's first run into the preceding run if their values match, and renumber the runs per key."""
    version_no = F.col("version_no")
    ordered_window = Window.partitionBy(*READING_KEY).orderBy("valid_from")
    is_boundary = (version_no == 1) | F.isnull("valid_to")
    value_changed = ~F.lag("mwh").over(ordered_window).eqNullSafe(F.col("mwh"))
    boundary_runs = (
        runs.filter(is_boundary)
        .withColumn(
            "step",
            F.when(version_no > 1, version_no - 1).otherwise(value_changed.cast("int")),
        )
        .withColumn(
            "valid_to",
            F.coalesce("valid_to", F.lead("valid_from").over(ordered_window)),
        )
        .withColumn("overall", F.sum("step").over(ordered_window).cast("int"))
    )
    merged_runs = boundary_runs.groupBy(
        *READING_KEY, F.col("overall").alias("version_no"), "mwh"
    ).agg(
        F.min("valid_from").alias("valid_from"),
        F.max_by("valid_to", "valid_from").alias("valid_to"),
        F.sum("fetches").alias("fetches"),
    )
    minute_offsets = boundary_runs.filter(version_no == 1).select(
        *READING_KEY, "minute", "overall"
    )
    interior_runs = runs.filter(~is_boundary).join(
        minute_offsets, [*READING_KEY, "minute"]
    )
    return merged_runs.unionByName(
        interior_runs.withColumn("version_no", F.col("overall") + version_no - 1).drop(
            "minute", "overall"
        )
    )
