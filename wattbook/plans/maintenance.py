"""Table maintenance: checksums, log compaction, and migrating rows to the current schema and policy.

Month and day partitions that need no changes are not rewritten.
"""

from datetime import date
from functools import partial, reduce

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from wattbook.functions.flags import CURRENT_FLAG_RULES, FlagRules
from wattbook.operators.audit import checksum, find_outdated_flags
from wattbook.schemas import DATASETS, QUARANTINE, RUN_LEDGER, Dataset
from wattbook.session import run_concurrently
from wattbook.sources.logs import CompactionResult
from wattbook.sources.store import Store
from wattbook.sources.tables import MonthlyTable


def compute_table_checksum(store: Store, table_name: str) -> DataFrame:
    """Return a single row with `table_name` and the table's current `row_count` and `checksum`."""
    return checksum(store.table_named(table_name).read()).select(
        F.lit(table_name).alias("table_name"), "*"
    )


def compact_logs(store: Store, first_open_day: date) -> list[CompactionResult]:
    """Compact the day partitions before `first_open_day` in the quarantine, the ledger and the smaller logs."""
    return run_concurrently(
        store.spark, *(partial(log.compact, first_open_day) for log in store.logs)
    )


def read_log_rows(store: Store, first_open_day: date) -> DataFrame:
    """Union the rows appended to the quarantine and the ledger, flagging whether each row's day is `closed`.

    Columns missing from a row's own log are empty strings if they are part of the other log's key, and null otherwise.
    """
    quarantine, ledger = (
        log.appended().withColumns(
            {"log_name": F.lit(log.spec.name), "log_day": log.day()}
        )
        for log in (store.quarantine, store.ledger)
    )
    key_cols = [*RUN_LEDGER.key, *QUARANTINE.key]
    is_closed = F.isnull("log_day") | (F.col("log_day") < first_open_day)
    combined = quarantine.unionByName(ledger, allowMissingColumns=True).fillna(
        "", key_cols
    )
    return combined.select(
        "log_name",
        *key_cols,
        "log_day",
        is_closed.alias("closed"),
        "error",
        *RUN_LEDGER.values
    )


def migrate_flags_column(table: MonthlyTable) -> list[int]:
    """Backfill empty flags on disk for rows that predate the flags column. Returns the months rewritten.

    The library reads such rows correctly without this migration; external tools that read the files do not.
    """
    months = _collect_months(
        table, table.read_as_stored().filter(F.isnull("quality_flags"))
    )
    if months:
        table.replace_months(table.read_with_lineage(months))
    return months


def repair_flags(store: Store, rules: FlagRules = CURRENT_FLAG_RULES) -> DataFrame:
    """Recompute both tables' quality flags, preserving values and timestamps. Returns the rows whose flags changed."""
    repairs = run_concurrently(
        store.spark,
        *(partial(_repair_dataset_flags, store, dataset, rules) for dataset in DATASETS)
    )
    return reduce(DataFrame.unionByName, repairs)


def _repair_dataset_flags(
    store: Store, dataset: Dataset, rules: FlagRules
) -> DataFrame:
    table = store.table_of(dataset)
    outdated = find_outdated_flags(table.read(), dataset, rules)
    months = _collect_months(table, outdated)
    if months:
        table.replace_months(
            table.read_with_lineage(months).withColumn(
                "quality_flags", rules.of_table(dataset)
            )
        )
    return outdated


def _collect_months(table: MonthlyTable, df: DataFrame) -> list[int]:
    return sorted(df.agg(F.collect_set(table.month)).first()[0])
