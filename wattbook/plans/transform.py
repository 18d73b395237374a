"""Transform stage: load the landing zone into the stored tables, the quarantine table and the run ledger.

There are no cross-table transactions. Every write is idempotent instead, so a rerun completes an interrupted run.
"""

from collections.abc import Sequence
from dataclasses import dataclass
from functools import partial

from pyspark.sql import DataFrame, Observation
from pyspark.sql import functions as F

from wattbook.functions.clock import utc_now
from wattbook.functions.flags import CURRENT_FLAG_RULES, FlagRules
from wattbook.operators.documents import extract_readings
from wattbook.operators.revisions import to_table_rows, is_valid_for_dataset
from wattbook.operators.validation import parse_feed_readings
from wattbook.plans.batch import Batch, staged_batch
from wattbook.plans.runs import Run, log, log_stages
from wattbook.plans.upsert import MergeResult, merge_changes, replace_table
from wattbook.schemas import DATASETS, QUARANTINE, Dataset
from wattbook.session import run_concurrently
from wattbook.sources.bronze import Bronze
from wattbook.sources.store import Store


@dataclass(frozen=True)
class Load:
    """Result of loading one dataset. Counts include rows written by earlier attempts of the same run."""

    rows_received: int
    rows_valid: int
    rows_quarantined: int
    rows_upserted: int
    merged: MergeResult


def quarantine_rejects(
    store: Store, readings: DataFrame, run_id: str
) -> dict[str, int]:
    """Quarantine new invalid rows and return per-dataset counts of the rejects first seen by this run.

    A reject present in both datasets is counted under demand. Only quarantine rows from the same fetch days are read.
    """
    with staged_batch(readings.filter(~F.col("valid")), DATASETS) as batch:
        return _quarantine_batch(store, batch, run_id)


def _quarantine_batch(store: Store, batch: Batch, run_id: str) -> dict[str, int]:
    if not batch.reject_days:
        return {dataset.name: 0 for dataset in DATASETS}
    unique_rejects = (
        batch.readings.filter(~F.col("valid"))
        .groupBy(*QUARANTINE.key)
        .agg(F.min(F.struct("dataset", "error")).alias("first"))
        .select(
            F.lit(run_id).alias("run_id"),
            *QUARANTINE.key,
            "first.dataset",
            "first.error",
        )
    )
    stored_rejects = store.quarantine.rows_of(batch.reject_days).filter(
        batch.has_reject_stamp()
    )
    # Force a sort-merge join: rejects compress so well that Spark would underestimate their size and broadcast them.
    stored_keys = stored_rejects.selectExpr(
        *QUARANTINE.key, "run_id AS first_run"
    ).hint("merge")
    joined = unique_rejects.join(stored_keys, list(QUARANTINE.key), "left")
    is_current_run = F.coalesce("first_run", "run_id") == run_id
    observation = Observation()
    count_exprs = [
        F.count_if(is_current_run & (F.col("dataset") == dataset.name)).alias(
            dataset.name
        )
        for dataset in DATASETS
    ]
    observed = store.quarantine.gathered(joined).observe(observation, *count_exprs)
    store.quarantine.append(observed.filter(F.isnull("first_run")))
    return observation.get


def load_readings(
    store: Store,
    readings: DataFrame,
    run: Run,
    datasets: Sequence[Dataset] = DATASETS,
    rules: FlagRules = CURRENT_FLAG_RULES,
    replace: bool = False,
) -> dict[Dataset, Load]:
    """Upsert valid readings, quarantine invalid ones and write a ledger entry for each dataset.

    If `replace` is set, overwrite the tables instead. The ledger is written last, so it only lists completed stages.
    """
    started_at = utc_now()

    def write_table(batch: Batch, dataset: Dataset) -> MergeResult:
        valid_rows = to_table_rows(
            batch.readings.filter(is_valid_for_dataset(dataset)), dataset, rules
        )
        if replace:
            return replace_table(store, dataset, valid_rows, batch.months[dataset])
        return merge_changes(
            store, dataset, valid_rows, batch.months[dataset], run.run_id
        )

    with staged_batch(readings, datasets) as batch:
        write_tasks = [partial(write_table, batch, dataset) for dataset in datasets]
        *merge_results, quarantine_counts = run_concurrently(
            store.spark,
            *write_tasks,
            partial(_quarantine_batch, store, batch, run.run_id),
        )
    loads = {
        dataset: Load(
            rows_received=batch.rows_received[dataset],
            rows_valid=batch.rows_valid[dataset],
            rows_quarantined=quarantine_counts[dataset.name],
            rows_upserted=merge_result.rows_written,
            merged=merge_result,
        )
        for dataset, merge_result in zip(datasets, merge_results)
    }
    log_stages(
        store,
        run,
        started_at,
        *(_build_ledger_entry(dataset, load) for dataset, load in loads.items()),
    )
    if new_reject_count := sum(load.rows_quarantined for load in loads.values()):
        log.warning(
            "%d new rows are in the quarantine under the run id %s",
            new_reject_count,
            run.run_id,
        )
    return loads


def transform(
    store: Store,
    run: Run | None = None,
    datasets: Sequence[Dataset] = DATASETS,
    files: DataFrame | None = None,
    rules: FlagRules = CURRENT_FLAG_RULES,
) -> dict[Dataset, Load]:
    """Load the documents in `files` (`file_name`, `body`), or by default replay the store's whole landing zone."""
    readings = (
        read_bronze_readings(store.bronze, datasets)
        if files is None
        else extract_readings(files, datasets)
    )
    return load_readings(store, readings, run or Run(), datasets, rules)


def transform_pending(
    store: Store, run: Run, datasets: Sequence[Dataset] = DATASETS
) -> dict[Dataset, Load]:
    """Load only the datasets' pending feed rows from the landing zone, including any left by an interrupted run."""
    landings = store.bronze.pending_landings(datasets)
    loads = load_readings(
        store, parse_feed_readings(store.bronze.rows(landings)), run, datasets
    )
    store.bronze.mark_loaded(landings, datasets)
    return loads


def read_bronze_readings(
    bronze: Bronze, datasets: Sequence[Dataset] = DATASETS
) -> DataFrame:
    """Return all readings in the bronze layer, from both documents and raw feed rows."""
    feed_readings = parse_feed_readings(bronze.rows(bronze.landings()))
    return extract_readings(bronze.documents(), datasets).unionByName(
        feed_readings, allowMissingColumns=True
    )


def _build_ledger_entry(dataset: Dataset, load: Load) -> dict:
    return {
        "stage": f"transform_{dataset.name}",
        "rows_received": load.rows_received,
        "rows_valid": load.rows_valid,
        "rows_quarantined": load.rows_quarantined,
        "rows_upserted": load.rows_upserted,
    }
