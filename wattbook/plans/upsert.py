"""Upsert converted rows into the stored demand and generation tables."""

from collections import Counter
from dataclasses import dataclass

from pyspark.sql import DataFrame, Observation
from pyspark.sql import functions as F

from wattbook.functions.clock import timestamp_to_month_key
from wattbook.functions.tally import to_month_counter, month_counts_agg
from wattbook.operators.revisions import changed_rows, in_shards, merge
from wattbook.operators.sieve import changed_days_prefilter
from wattbook.plans.runs import log
from wattbook.schemas import Dataset
from wattbook.sources.scratch import materialize
from wattbook.sources.store import Store
from wattbook.sources.tables import PATCH, MonthlyTable

# For batches up to this size, semi-join the stored rows on the batch's keys to avoid shuffling unaffected rows.
# For larger batches, prefilter the stored rows by region and day.
SMALL_BATCH_ROWS = 1_000_000

# A large batch's task count is based on all stored rows in its months. Above this ratio of stored rows to batch rows,
# that would split the patch into tiny files, so the prefiltered row count is used instead.
MOST_STORED_PER_BATCH_ROW = 10


@dataclass(frozen=True)
class MergeResult:
    """Result of a merge. `written` scans the inserted, updated or repaired rows, if any.

    In the table, those rows are tagged with this merge's `batch_no`.
    """

    rows_written: int = 0
    written: DataFrame | None = None
    batch_no: int | None = None

    def with_rest_of(self, table: MonthlyTable) -> DataFrame:
        """Return the full table with a `written` column that flags the rows written by this merge."""
        is_written = F.col("batch_no").eqNullSafe(self.batch_no)
        return table.read_with_lineage().select(
            *table.spec.columns, is_written.alias("written")
        )


@dataclass(frozen=True)
class UpsertResult:
    """Result of an upsert. `table` is the full resulting table with each row's `action`, evaluated lazily."""

    rows_written: int
    table: DataFrame


def merge_changes(
    store: Store,
    dataset: Dataset,
    incoming: DataFrame,
    months: Counter[int],
    run_id: str | None = None,
) -> MergeResult:
    """Merge rows with unique keys into the dataset's table. `months` holds the incoming row count per month.

    Only those months are read, and only changed rows are written, as a patch. A new value invalidates the derived
    metrics for its hour and the next; a change to only the fetch timestamp or flags does not.
    """
    if not months:
        return MergeResult()
    table = store.table_of(dataset)
    key_cols = list(dataset.table.key)
    stored = table.read_all_layers(months)
    incoming_count = months.total()
    if incoming_count <= SMALL_BATCH_ROWS:
        stored = stored.join(incoming.select(key_cols), key_cols, "left_semi")
        stored_counts = Counter(
            {
                month: months[month] * len(paths)
                for month, paths in table.layers_of(months).items()
            }
        )
    else:
        stored = stored.filter(changed_days_prefilter(incoming, incoming_count))
        stored_counts = table.rows_in(table.layers_of(months))
        if stored_counts.total() > MOST_STORED_PER_BATCH_ROW * incoming_count:
            stored_counts = to_month_counter(
                stored.groupBy(table.month).count().collect()
            )
    staged, rows_written = table.stage(
        changed_rows(stored, incoming, dataset, run_id, months + stored_counts), PATCH
    )
    if not rows_written:
        staged.discard()
        return MergeResult()
    staged.publish()
    table.fold()
    patch = (
        store.spark.read.schema(dataset.table.schema).parquet(staged.path).drop("month")
    )
    return MergeResult(rows_written, patch, staged.number)


def upsert(store: Store, dataset: Dataset, incoming: DataFrame) -> UpsertResult:
    """Upsert already converted rows, one per key, into the dataset's table.

    The input is materialized once in the shared scratch folder, and row counts are collected in the same pass.
    """
    snapshot = store.table_of(dataset).read()
    observation = Observation()
    count_exprs = month_counts_agg(timestamp_to_month_key("period_utc")).alias(
        "months"
    ), F.count("*").alias("count")
    incoming = materialize(incoming.observe(observation, *count_exprs), "converted")
    merge_result = merge_changes(
        store, dataset, incoming, to_month_counter(observation.get["months"])
    )
    log.info("%s: %d rows written", dataset.table.name, merge_result.rows_written)
    prefilter = changed_days_prefilter(incoming, observation.get["count"])
    merged = merge(snapshot.filter(prefilter), incoming, dataset).drop("stored_mwh")
    return UpsertResult(
        merge_result.rows_written,
        merged.unionByName(
            snapshot.filter(~prefilter).withColumn("action", F.lit("untouched"))
        ),
    )


def replace_table(
    store: Store,
    dataset: Dataset,
    incoming: DataFrame,
    months: Counter[int] | None = None,
) -> MergeResult:
    """Overwrite the dataset's table, discarding all existing rows. Behaves like `merge_changes` on an empty table."""
    table = store.table_of(dataset)
    return MergeResult(
        table.replace(in_shards(incoming, months)), table.read(), table.last_batch()
    )
