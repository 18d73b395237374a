"""Deduplicate and upsert hourly readings. The latest fetch wins, both within a batch and against stored rows.

Fetch timestamps are compared as strings and never parsed. Only valid readings are considered, so an invalid revision
never overwrites a value.
"""

import math
from collections.abc import Mapping, Sequence
from itertools import accumulate

from pyspark.sql import Column, DataFrame, Window, WindowSpec
from pyspark.sql import functions as F

from wattbook.functions.clock import to_utc_date, epoch_hour, hour_start, month_key
from wattbook.functions.flags import CURRENT_FLAG_RULES, FlagRules
from wattbook.operators.ordered import BLOCK_HOURS
from wattbook.operators.validation import READING_KEY, parse_feed_readings
from wattbook.policy import DEMAND_KIND
from wattbook.schemas import DEMAND, FUELMIX, Dataset
from wattbook.session import get_shuffle_partitions

WRITING_ACTIONS = ("inserted", "updated", "repaired")

# Shuffle partitions are sized for about a year of data, so a month gets a twelfth of them, but at least this many.
_MIN_SHARDS_PER_MONTH = 256

# Number of hash buckets used to split a month across tasks.
_SLOTS_PER_MONTH = 1 << 24

# An hourly row takes about 200 bytes during a sort, ten times the shuffle size that Spark measures.
ROWS_PER_TASK = 500_000


def arrival_order(readings: DataFrame) -> list[Column]:
    """Return the tie-breakers for equal `fetched_at`: gzip over uncompressed files, then file name, then position."""
    if "file_name" not in readings.columns:
        return [F.col("position")]
    return [F.col("file_name").endswith(".gz"), F.col("file_name"), F.col("position")]


def condense(readings: DataFrame) -> DataFrame:
    """Deduplicate to the latest valid reading per key and one row per distinct reject. `elements` counts input rows.

    The latest reading is selected with `max`, so partial aggregation emits one candidate per key and task, however
    often the key was fetched. Spark sorts by the grouping columns to compute it. Putting `dataset` and `error` first
    clusters each dataset's valid and rejected rows, so a scan for one group skips the Parquet pages of the others.
    """
    rejected_at = F.when(F.isnotnull("error"), F.col("fetched_at"))
    group_columns = [*READING_KEY, "raw", "error"]
    leading_columns = ("dataset", "error")
    return (
        readings.groupBy(
            *leading_columns,
            *(name for name in group_columns if name not in leading_columns),
            rejected_at,
        )
        .agg(winner(readings), F.count_if("is_row").alias("elements"))
        .select(
            *group_columns,
            "winner.fetched_at",
            "winner.mwh",
            F.isnull("error").alias("valid"),
            "elements",
        )
    )


def to_table_rows(
    latest_readings: DataFrame, dataset: Dataset, rules: FlagRules = CURRENT_FLAG_RULES
) -> DataFrame:
    """Convert deduplicated readings to the dataset's table schema, adding quality flags."""
    renamed = latest_readings.withColumnsRenamed(
        {"kind": dataset.kind_field, "mwh": dataset.measure}
    )
    return renamed.withColumn("quality_flags", rules.of_table(dataset)).select(
        dataset.table.columns
    )


def convert_raw_rows(
    raw_df: DataFrame, dataset: Dataset, rules: FlagRules = CURRENT_FLAG_RULES
) -> DataFrame:
    """Validate, deduplicate and flag the dataset's raw rows, returning one row per key.

    The latest readings for a block of consecutive hours are packed into one array. They usually share a `fetched_at`,
    so keeping them together compresses well in this and every later shuffle, regardless of the partition count.
    """
    readings = parse_feed_readings(raw_df).filter(is_valid_for_dataset(dataset))
    hour = epoch_hour("period_utc")
    offset = F.col("_place")
    latest_per_hour = F.array(
        *(F.max(F.when(offset == i, F.col("candidate"))) for i in range(BLOCK_HOURS))
    )
    latest_readings = (
        readings.withColumns(
            {
                "_place": F.pmod(hour, BLOCK_HOURS),
                "candidate": _candidate_struct(readings),
            }
        )
        .withColumn("_first_hour", hour - offset)
        .groupBy("region", "_first_hour", "kind")
        .agg(latest_per_hour.alias("winners"))
        .select(
            "region",
            "_first_hour",
            "kind",
            F.posexplode("winners").alias("_place", "winner"),
        )
        .filter(F.isnotnull("winner"))
        .withColumn("period_utc", hour_start(F.col("_first_hour") + offset))
    )
    return to_table_rows(
        latest_readings.select("*", "winner.fetched_at", "winner.mwh"), dataset, rules
    )


def is_valid_for_dataset(dataset: Dataset) -> Column:
    return F.col("valid") & (F.col("dataset") == dataset.name)


def winner(readings: DataFrame) -> Column:
    """Return an aggregate of the latest reading's `fetched_at`, arrival order and value, as the struct `winner`."""
    return F.max(_candidate_struct(readings)).alias("winner")


def _candidate_struct(readings: DataFrame) -> Column:
    return F.struct("fetched_at", *arrival_order(readings), "mwh")


def merge(stored: DataFrame, incoming: DataFrame, dataset: Dataset) -> DataFrame:
    """Return the table after upserting a deduplicated batch, with each row's `action` and previous `stored_mwh`."""
    joined = join_stored_and_incoming(stored, incoming, dataset).withColumn(
        "stored_mwh", F.col(dataset.measure)
    )
    return apply_incoming(joined, dataset).select(
        *dataset.table.columns, "action", "stored_mwh"
    )


def changed_rows(
    stored: DataFrame,
    incoming: DataFrame,
    dataset: Dataset,
    run_id: str | None = None,
    rows_per_month: Mapping[int, int] | None = None,
) -> DataFrame:
    """Return the batch rows that a merge writes, partitioned by `in_shards`.

    `stored` must include all layers of the stored rows with their lineage columns. `revalued_in` keeps its stored value
    and is null for a new key or value. Rows written by an earlier attempt of the same run are included, so that a retry
    counts them. A single shuffle resolves the layers, matches stored to incoming rows and partitions them for writing.
    `rows_per_month` counts the rows of both inputs.
    """
    key = dataset.table.key
    mwh = dataset.measure
    current_run_id = F.lit(run_id).cast("string")
    existing = stored.select(
        *key,
        "batch_no",
        F.struct(*dataset.table.values, "revalued_in", "run_id").alias("held"),
    )
    combined = in_shards(
        _prefix_incoming_columns(incoming, dataset).unionByName(
            existing, allowMissingColumns=True
        ),
        rows_per_month,
    )
    version_window = sharded_key_window(key, rows_per_month).orderBy(
        F.asc_nulls_last("batch_no")
    )
    paired = combined.withColumn("held", F.lag("held").over(version_window)).select(
        "*", "held.*"
    )
    revalued_in = F.when(F.col(mwh) == F.col(f"incoming_{mwh}"), F.col("revalued_in"))
    merged = apply_incoming(paired.withColumn("revalued_in", revalued_in), dataset)
    written_by_run = is_written() | (F.col("action") == "replayed") & (
        F.col("run_id") == current_run_id
    )
    return merged.filter(written_by_run).select(
        *dataset.table.columns, "revalued_in", current_run_id.alias("run_id")
    )


def join_stored_and_incoming(
    stored: DataFrame, incoming: DataFrame, dataset: Dataset
) -> DataFrame:
    """Full outer join stored and incoming rows on the table key, with the batch's values as `incoming_<column>`."""
    return stored.join(
        _prefix_incoming_columns(incoming, dataset),
        list(dataset.table.key),
        "full_outer",
    )


def _prefix_incoming_columns(incoming: DataFrame, dataset: Dataset) -> DataFrame:
    return incoming.withColumnsRenamed(
        {column: f"incoming_{column}" for column in dataset.table.values}
    )


def in_shards(
    df: DataFrame,
    rows_per_month: Mapping[int, int] | None = None,
    day: Column | None = None,
) -> DataFrame:
    """Repartition by a `_shard` column that matches the output file layout. Assumes few rows per key.

    A shard covers one month or adjacent months, so a task does not write a small file for every month. Each region-day
    (at most 24 keys per fuel) stays in one shard, so files compress well and readers can sum an hour's fuels before
    they shuffle. `rows_per_month` gives an upper bound on each month's row count, which lets the task count scale
    with large inputs regardless of the session's shuffle partition setting.
    """
    spark = df.sparkSession
    day = to_utc_date("period_utc") if day is None else day
    month = month_key(day)
    region_day_hash = F.xxhash64("region", day)
    num_tasks = _task_count(rows_per_month)
    if num_tasks <= 1:
        shards_per_month = max(
            _MIN_SHARDS_PER_MONTH, get_shuffle_partitions(spark) // 12
        )
        shard = month.cast("long") * shards_per_month + F.pmod(
            region_day_hash, shards_per_month
        )
        return df.withColumn("_shard", shard).repartition("_shard")
    num_tasks = max(num_tasks, spark.sparkContext.defaultParallelism)
    shard = (
        _partition_position(rows_per_month, month, region_day_hash) * num_tasks
    ).cast("int")
    return df.withColumn("_shard", shard).repartitionById(num_tasks, "_shard")


def sharded_key_window(
    key: Sequence[str], rows_per_month: Mapping[int, int] | None
) -> WindowSpec:
    """Return a per-key window that needs no further shuffle after `in_shards` with the same `rows_per_month`.

    Sorting is fastest when the leading column varies, so `_shard` goes last when each task has a single shard.
    """
    return (
        Window.partitionBy(*key, "_shard")
        if _task_count(rows_per_month) > 1
        else Window.partitionBy("_shard", *key)
    )


def _task_count(rows_per_month: Mapping[int, int] | None) -> int:
    return (
        math.ceil(sum(rows_per_month.values()) / ROWS_PER_TASK) if rows_per_month else 0
    )


def _partition_position(
    rows_per_month: Mapping[int, int], month: Column, row_hash: Column
) -> Column:
    """Map each row to a position from 0 to 1, ordered by month and then by hash bucket.

    Each month's range is proportional to its row count, so equal-width ranges contain equally many rows. Range
    partitioning would need an extra scan of all rows to find such bounds.
    """
    months = sorted(rows_per_month)
    total_rows = sum(rows_per_month.values())
    widths = [rows_per_month[month_id] / total_rows for month_id in months]
    ranges = zip(months, accumulate(widths, initial=0), widths)
    entries = ", ".join(
        f"{month_id}, array({start}D, {width}D)" for month_id, start, width in ranges
    )
    month_range = F.expr(f"map({entries})")[month]
    return (
        month_range[0]
        + month_range[1] * F.pmod(row_hash, _SLOTS_PER_MONTH) / _SLOTS_PER_MONTH
    )


def apply_incoming(paired: DataFrame, dataset: Dataset) -> DataFrame:
    """Add the merge `action` to each stored/incoming pair, and apply the incoming values where the action is a write.

    A newer `fetched_at` is written even if the value is unchanged; otherwise a late-arriving fetch from between the two
    timestamps could overwrite it. An equal `fetched_at` is written only if the value or flags differ, so replays are
    idempotent while a policy change still repairs old rows.
    """
    mwh = dataset.measure
    action = F.expr(f"""
        CASE WHEN incoming_fetched_at IS NULL THEN 'untouched'
             WHEN fetched_at IS NULL THEN 'inserted'
             WHEN incoming_fetched_at > fetched_at THEN 'updated'
             WHEN incoming_fetched_at < fetched_at THEN 'stale'
             WHEN incoming_{mwh} = {mwh} AND incoming_quality_flags = quality_flags THEN 'replayed'
             ELSE 'repaired' END
    """)
    written = is_written()
    updates = {
        name: F.when(written, F.col(f"incoming_{name}")).otherwise(F.col(name))
        for name in dataset.table.values
    }
    return paired.withColumn("action", action).withColumns(updates)


def is_written() -> Column:
    return F.expr(f"action IN {WRITING_ACTIONS}")


def to_long_form(table: DataFrame, dataset: Dataset) -> DataFrame:
    """Convert a stored table to the shared long format with `dataset`, `kind` and `mwh`, keeping other columns."""
    kind = F.lit(DEMAND_KIND) if dataset is DEMAND else F.col(dataset.kind_field)
    passthrough_columns = [
        column
        for column in table.columns
        if column not in (*dataset.table.key, dataset.measure)
    ]
    return table.select(
        F.lit(dataset.name).alias("dataset"),
        "region",
        "period_utc",
        kind.alias("kind"),
        F.col(dataset.measure).alias("mwh"),
        *passthrough_columns,
    )


def union_long_form(demand: DataFrame, fuelmix: DataFrame) -> DataFrame:
    return to_long_form(demand, DEMAND).unionByName(to_long_form(fuelmix, FUELMIX))
