import re
import shutil
from datetime import date, timedelta
from pathlib import Path
from unittest.mock import Mock

import pytest

from tests.builders import (
    EARLY,
    LATE,
    document,
    api_record,
    make_df,
    hour,
    collect_sorted_tuples,
)
from wattbook.functions.clock import utc_now
from wattbook.operators.documents import extract_readings
from wattbook.plans.maintenance import (
    compact_logs,
    compute_table_checksum,
    read_log_rows,
)
from wattbook.plans.runs import Run, make_run_id, log_stages
from wattbook.plans.transform import quarantine_rejects
from wattbook.schemas import BRONZE_FILES, QUARANTINE, RUN_LEDGER
from wattbook.sources import folders, logs
from wattbook.sources.folders import ConcurrentWriteError, OwnFolder
from wattbook.sources.logs import CompactionResult
from wattbook.sources.store import Store

SECOND = date(2024, 11, 2)
FOURTH = date(2024, 11, 4)


def populate_log(
    store: Store, batch_ids: range, timestamps=(EARLY, LATE, "")
) -> list[tuple]:
    batches = [
        [("run", fetched_at, str(batch_id), "made up") for fetched_at in timestamps]
        for batch_id in batch_ids
    ]
    for batch in batches:
        store.quarantine.append(make_df(store.spark, QUARANTINE, batch).coalesce(1))
    return sorted(sum(batches, []))


def get_partition_days(df) -> list[str]:
    return sorted(re.search("log_day=([^/]*)", file)[1] for file in df.inputFiles())


def corrupt_day_partition(log: logs.LogTable, day: date) -> None:
    """Add an invalid Parquet file to the day's partition so that any job reading it fails."""
    (Path(log.folder) / f"log_day={day}/loose/spoilt.snappy.parquet").write_text(
        "made up for the test: not Parquet"
    )


def quarantine(store: Store, fetched_at: str, run_id: str) -> int:
    files_df = make_df(
        store.spark,
        BRONZE_FILES,
        [("demand_1.json", document([api_record(value="?")], fetched_at))],
    )
    return quarantine_rejects(store, extract_readings(files_df), run_id)["demand"]


def test_rows_are_partitioned_by_valid_date_prefix_of_timestamp(store):
    invalid_timestamps = [
        "",
        "0000-01-01",
        "2023-02-29T06",
        "2024-1-2 06:00",
        " 2024-11-02",
        "٢٠٢٤-١١-٠٢",
        "../x",
    ]
    populate_log(
        store,
        range(1),
        [EARLY, "0001-01-01", "2024-11-031", "9999-12-31/x", *invalid_timestamps],
    )
    assert store.quarantine.days() == [
        date.min,
        SECOND,
        date(2024, 11, 3),
        date.max,
        None,
    ]
    assert store.quarantine.days(since=date(2024, 11, 3)) == [
        date(2024, 11, 3),
        date.max,
        None,
    ]
    assert collect_sorted_tuples(
        store.quarantine.rows_of([None]), "fetched_at"
    ) == sorted((fetched_at,) for fetched_at in invalid_timestamps)


def test_quarantine_prunes_partitions_to_batch_days_and_is_idempotent(spark, store):
    populate_log(store, range(1))
    corrupt_day_partition(store.quarantine, SECOND)
    append_spy = store.quarantine.append = Mock(wraps=store.quarantine.append)
    assert [quarantine(store, LATE, run_id) for run_id in ("first", "replay")] == [1, 0]
    plan = spark._jvm.PythonSQLUtils.explainString(
        append_spy.call_args.args[0]._jdf.queryExecution(), "formatted"
    )
    assert re.search(r"PartitionFilters: \[.*log_day#\d+ = 2024-11-04", plan)


def test_run_scans_ledger_only_from_its_start_date_and_is_logged_once(store):
    started_at, earlier_time = (utc_now() - timedelta(days=days) for days in (2, 3))
    log_stages(store, Run("by hand"), earlier_time, {"stage": "derive"})
    log_stages(store, Run("by hand"), utc_now(), {"stage": "derive"})
    corrupt_day_partition(store.ledger, earlier_time.date())
    for attempted_at in (started_at, utc_now()):
        log_stages(
            store,
            Run(make_run_id(started_at, "retried")),
            attempted_at,
            {"stage": "report"},
        )
    assert collect_sorted_tuples(
        store.ledger.rows_of(store.ledger.days(started_at.date())), "stage"
    ) == [("report",)]


def test_compaction_leaves_one_file_per_closed_day_and_preserves_checksums(
    spark, store, tmp_path
):
    rows = populate_log(store, range(5))
    for i in range(3):
        store.ledger.append(
            make_df(
                spark,
                RUN_LEDGER,
                [(str(i), "derive", hour(i), "v1", 0, 1, 0, 1, 0, 0.5)],
            )
        )
    checksums_before = [
        compute_table_checksum(store, name).first()
        for name in ("quarantine", "run_ledger")
    ]
    open_day_files = sorted(store.quarantine.rows_of([FOURTH]).inputFiles())

    assert compact_logs(store, FOURTH)[:2] == [
        CompactionResult("quarantine", 2, 15, 7),
        CompactionResult("run_ledger", 1, 3, 1),
    ]
    assert [
        compute_table_checksum(store, name).first()
        for name in ("quarantine", "run_ledger")
    ] == checksums_before
    assert get_partition_days(store.quarantine.read()) == [
        "2024-11-02",
        *["2024-11-04"] * 5,
        "undated",
    ]
    assert sorted(store.quarantine.rows_of([FOURTH]).inputFiles()) == open_day_files
    assert set(
        collect_sorted_tuples(
            read_log_rows(store, FOURTH), "log_name", "stage", "log_day", "closed"
        )
    ) == {
        *(("quarantine", "", day, day != FOURTH) for day in (None, SECOND, FOURTH)),
        ("run_ledger", "derive", date(2024, 11, 1), True),
    }
    paths_before = set(Path(store.root).rglob("*"))
    assert not any(result.days_packed for result in compact_logs(store, FOURTH))
    assert set(Path(store.root).rglob("*")) == paths_before

    superseded_paths = {
        Path(path.removeprefix("file:")) for path in store.quarantine.superseded()
    }
    assert sorted(path.parent.name for path in superseded_paths) == [
        "log_day=2024-11-02",
        "log_day=undated",
    ]
    shutil.copytree(
        store.root,
        tmp_path / "kept",
        ignore=lambda directory, names: [
            n for n in names if Path(directory, n) in superseded_paths
        ],
    )
    assert (
        collect_sorted_tuples(Store(spark, str(tmp_path / "kept")).quarantine.read())
        == rows
    )


def test_compacted_day_accepts_late_rows_skips_duplicates_and_is_recompacted(store):
    populate_log(store, range(2), [EARLY])
    for run_id, expected_count in (("first", 1), ("replay", 0)):
        assert store.quarantine.compact(FOURTH) == CompactionResult(
            "quarantine", 1, 2, 1
        )
        assert quarantine(store, EARLY, run_id) == expected_count
    assert collect_sorted_tuples(store.quarantine.read(), "run_id") == [
        ("first",),
        ("run",),
        ("run",),
    ]


def test_large_partition_is_compacted_into_multiple_files_once(spark, store):
    df = make_df(
        spark, QUARANTINE, [("run", EARLY, str(i), "made up") for i in range(3000)]
    )
    store.quarantine.append(df.repartition(12))
    target_file_bytes = folders.size(spark, store.quarantine.folder) // 4 + 1
    assert 1 < store.quarantine.compact(FOURTH, target_file_bytes).files_after <= 4
    assert store.quarantine.compact(FOURTH, target_file_bytes).days_packed == 0
    assert collect_sorted_tuples(store.quarantine.read()) == collect_sorted_tuples(df)


@pytest.mark.parametrize(
    ("step", "done"), [("move", 0), ("mark", 0), ("move", 1), ("mark", 1)]
)
def test_interrupted_compaction_does_not_lose_or_duplicate_rows(
    store, monkeypatch, step, done
):
    def fail_after_allowed_calls(*args):
        if next(allowed_calls, None) is None:
            raise InterruptedError
        original_step(*args)

    rows = populate_log(store, range(2), [EARLY, ""])
    allowed_calls = iter(range(done))
    original_step = getattr(folders, step)
    with monkeypatch.context() as patch, pytest.raises(InterruptedError):
        patch.setattr(folders, step, fail_after_allowed_calls)
        patch.setattr(OwnFolder, "discard", Mock())
        store.quarantine.compact(FOURTH)
    rows = sorted(rows + populate_log(store, range(2, 3), [EARLY, ""]))
    assert collect_sorted_tuples(store.quarantine.read()) == rows
    assert store.quarantine.compact(FOURTH).files_after == 2
    assert collect_sorted_tuples(store.quarantine.read()) == rows


def test_compaction_aborts_on_checksum_mismatch_or_concurrent_append(
    spark, store, monkeypatch
):
    def compact_then_append(*args):
        original_pack(*args)
        rows.extend(populate_log(store, range(2, 3), [EARLY]))

    rows = populate_log(store, range(2), [EARLY])
    original_pack = store.quarantine._pack
    with monkeypatch.context() as patch, pytest.raises(RuntimeError, match="differ"):
        patch.setattr(
            logs, "checksum", Mock(side_effect=[spark.range(1), spark.range(1, 2)])
        )
        store.quarantine.compact(FOURTH)
    store.quarantine._pack = compact_then_append
    with pytest.raises(ConcurrentWriteError):
        store.quarantine.compact(FOURTH)
    assert (
        collect_sorted_tuples(store.quarantine.read()) == rows
        and store.quarantine.superseded() == []
    )
