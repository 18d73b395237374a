"""Tests for batched ingestion of a stream's backlog. All files and rows are synthetic."""

from pathlib import Path

import pytest
from pyspark.errors import StreamingQueryException

from tests.builders import (
    document,
    api_record,
    make_df,
    hour,
    page_body,
    page_row,
    collect_sorted_tuples,
    feed_row,
)
from tests.test_landing_zone import (
    run_document_stream,
    write_landing_file,
    read_run_log,
)
from tests.test_watched_tables import deliver
from wattbook.cli import EXIT_REFUSED, main
from wattbook.plans.ingest import land_pages
from wattbook.schemas import API_PAGES, DEMAND_FEED, FUEL_FEED
from wattbook.sources import folders
from wattbook.sources.store import Store
from wattbook.streaming.arrivals import DocumentFileTracker, TableFileTracker
from wattbook.streaming.readers import watched_feeds


def get_file_names_by_run(batches) -> dict[str, list[str]]:
    return {
        run_id: [name for (name,) in collect_sorted_tuples(files_df, "file_name")]
        for run_id, files_df in batches
    }


def test_batches_follow_arrival_order_and_include_each_file_and_bundle_once(
    spark, store
):
    for name in (
        "demand_a.json",
        "2024/11/02/demand_b.json",
        "2024/11/02/demand_c.json",
        "2023/01/01/demand_d.json",
    ):
        write_landing_file(store, name, 0)
    land_pages(store, make_df(spark, API_PAGES, [page_row(page_body([api_record()]))]))
    ((page_name,),) = collect_sorted_tuples(store.bronze.pages(), "file_name")
    assert get_file_names_by_run(DocumentFileTracker(store, 2).take("run", 2)) == {
        "run-000001": ["demand_b.json", "demand_d.json"],
        "run-000002": [page_name, "demand_c.json"],
        "run-000003": ["demand_a.json"],
    }
    assert [
        list(DocumentFileTracker(store, 2).take(run_id, 2))
        for run_id in ("run", "next")
    ] == [[], []]


def test_feeds_advance_together_and_retry_can_change_batch_size(store, tmp_path):
    def iter_row_ids_by_run(batch_size: int):
        tracker = TableFileTracker(store.taken_by("rows"), watched_feeds(tmp_path))
        return (
            (
                run_id,
                [row_id for (row_id,) in collect_sorted_tuples(batch_df, "row_id")],
            )
            for run_id, batch_df in tracker.take("run", batch_size)
        )

    for day in (1, 2, 3):
        deliver(tmp_path, DEMAND_FEED, f"2024/11/0{day}/a", feed_row(day))
        deliver(
            tmp_path, FUEL_FEED, f"2024/11/0{day}/a", feed_row(10 + day, kind="SUN")
        )
    interrupted_run = iter_row_ids_by_run(2)
    assert [next(interrupted_run), next(interrupted_run)] == [
        ("run-000001", [1, 11]),
        ("run-000002", [2, 12]),
    ]
    assert list(iter_row_ids_by_run(3)) == [
        ("run-000002", [2, 3, 12]),
        ("run-000003", [13]),
    ]

    checkpoint_path = f"{store.taken_by('rows').folder}/_STORED_UNTIL"
    folders.write_text_file(
        store.spark,
        checkpoint_path,
        folders.read_text_file(store.spark, checkpoint_path)[:-5],
    )
    assert list(iter_row_ids_by_run(5)) == [
        ("run-000001", [1, 2, 3, 11, 12]),
        ("run-000002", [13]),
    ]


def test_interrupted_backlog_keeps_folders_open_and_restart_skips_stored_batches(
    spark, store
):
    def fail_after_first_batch(*args, **kwargs):
        if store.ledger.days():
            raise InterruptedError
        return original_stage(*args, **kwargs)

    first_file, _, revised_file = (
        write_landing_file(store, f"2024/0{month}/01/demand_{month}.json", month)
        for month in (1, 2, 3)
    )
    revised_file.write_text(document([api_record(1, value="7")]))
    failing_store = Store(spark, store.root)
    original_stage, failing_store.demand.stage = (
        failing_store.demand.stage,
        fail_after_first_batch,
    )
    with pytest.raises(StreamingQueryException):
        run_document_stream(failing_store, files_at_once=2)
    assert DocumentFileTracker(store, 2).open_from() is None

    first_file.write_text(
        "Damaged on purpose, so that opening this file again would quarantine it."
    )
    assert main(["stream", "--store", store.root, "--files-at-once", "2"], spark) == 0
    assert collect_sorted_tuples(store.demand.read(), "period_utc", "demand_mwh") == [
        (hour(1), 7),
        (hour(2), 100),
    ]
    assert read_run_log(store) == [(2, 0, 2), (1, 0, 1)]


def test_rejects_zero_batch_size(spark, store):
    assert (
        main(["stream", "--store", store.root, "--files-at-once", "0"], spark)
        == EXIT_REFUSED
    )
    assert not Path(store.root).exists()
