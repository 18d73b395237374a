"""Tests for listing and reading landing zone files and for document stream file discovery. All files are synthetic."""

import os
from contextlib import closing
from datetime import date
from pathlib import Path
from unittest.mock import Mock

import pytest
from pyspark.errors import PythonException, StreamingQueryException

from tests.builders import (
    document,
    api_record,
    make_df,
    hour,
    page_body,
    page_row,
    collect_sorted_tuples,
)
from wattbook.functions.clock import utc_now
from wattbook.plans.archive import archive_documents
from wattbook.plans.ingest import ingest_pages
from wattbook.schemas import API_PAGES
from wattbook.sources import listing
from wattbook.sources.bronze import read_document_files
from wattbook.sources.listing import list_files
from wattbook.sources.store import Store
from wattbook.streaming.arrivals import DocumentFileTracker, WatchOptions
from wattbook.streaming.batches import StreamOptions
from wattbook.streaming.tables import stream_documents


def write_landing_file(store: Store, name: str, offset: int | None = None) -> Path:
    """Atomically write a document with one hourly record, or an empty file if `offset` is None."""
    path = Path(store.bronze.files_folder, name)
    path.parent.mkdir(parents=True, exist_ok=True)
    path.with_name(".arriving").write_text(
        "" if offset is None else document([api_record(offset)])
    )
    return path.with_name(".arriving").rename(path)


def run_document_stream(store: Store, **watch_options) -> None:
    stream_documents(store, WatchOptions(**watch_options)).awaitTermination()


def read_run_log(store: Store) -> list[tuple]:
    ledger_df = store.ledger.read().filter("stage = 'transform_demand'")
    return [
        row[1:]
        for row in collect_sorted_tuples(
            ledger_df, "run_id", "rows_received", "rows_quarantined", "rows_upserted"
        )
    ]


@pytest.fixture
def folders_listed(tmp_path, monkeypatch):
    """Yield a function that returns the landing zone directories listed by Spark tasks since its previous call."""

    def record_listing(storage, directory: str):
        with open(log_path, "a") as file:
            file.write(f"{directory}\n")
        return original_names(storage, directory)

    def read_new_listings() -> set[str]:
        return set(reader.read().splitlines())

    log_path = str(tmp_path / "listed")
    original_names = listing.Storage.names
    monkeypatch.setattr(
        listing,
        "Storage",
        type("Recording", (listing.Storage,), {"names": record_listing}),
    )
    with open(log_path, "w+") as reader:
        yield read_new_listings


@pytest.mark.parametrize("mounted", [True, False])
def test_paginated_listing_reads_mounted_and_unmounted_storage(
    spark, store, monkeypatch, mounted
):
    names = [f"demand_{i} +%2F.json" for i in range(7)] + [
        "2024/11/02/demand_a.json",
        "b/c/demand_b.json",
    ]
    for name in [*names, "_hidden/demand_c.json", "notes.txt"]:
        write_landing_file(store, name, 0)
    monkeypatch.setattr(listing, "PAGE_NAMES", 4)
    monkeypatch.setattr(listing, "is_mounted", lambda _: mounted)
    expected = sorted((Path(name).name, document([api_record()])) for name in names)
    assert (
        collect_sorted_tuples(read_document_files(spark, store.bronze.files_folder))
        == expected
    )


def test_flat_directory_is_listed_lazily(tmp_path, monkeypatch):
    def tracking_scandir(path: str):
        with original_scandir(path) as entries:
            for entry in entries:
                seen.append(entry)
                yield entry

    for i in range(50):
        (tmp_path / f"demand_{i}.json").touch()
    seen, original_scandir = [], os.scandir
    monkeypatch.setattr(listing, "PAGE_NAMES", 10)
    with monkeypatch.context() as patch:
        patch.setattr(os, "scandir", lambda path: closing(tracking_scandir(path)))
        batches = listing._to_record_batches(
            listing._list_top_level(
                listing.Storage(tmp_path.as_uri()).names, [""], None
            )
        )
        assert [len(seen) for _ in batches] == [10, 20, 30, 40, 50]


def test_reads_file_with_non_utf8_name(spark, store):
    write_landing_file(store, os.fsdecode(b"demand_\xff.json"), 0)
    assert collect_sorted_tuples(store.bronze.documents()) == [
        ("demand_�.json", document([api_record()]))
    ]


def test_listing_prunes_only_closed_arrival_date_directories(spark, store):
    closed_paths = ["2023/12/31/a", "2023/b", "2024/10/31/c", "2024/11/01/deep/d"]
    open_paths = [
        "2024/11/02/e",
        "2024/11/f",
        "2024/12/01/g",
        "2025/01/01/h",
        "1999",
        "1999-01-01/i",
        "x/2020/01/01/j",
    ]
    for name in closed_paths + open_paths:
        write_landing_file(store, name)
    listing_df = list_files(
        spark, store.bronze.files_folder, open_from=date(2024, 11, 2)
    )
    assert collect_sorted_tuples(listing_df, "path") == sorted(
        (name,) for name in open_paths
    )


def test_archived_and_unrecognized_files_are_skipped_and_read_errors_propagate(
    spark, store, tmp_path
):
    other_store = Store(spark, str(tmp_path / "elsewhere"))
    landing_dir = write_landing_file(store, "demand_2.json", 2).parent
    write_landing_file(other_store, "demand_1.json", 1)
    archive_documents(other_store.bronze.files_folder, store.bronze.archive)
    for name in ("demand_1.json", "notes"):
        (landing_dir / name).symlink_to(tmp_path / "cannot be opened")
    assert collect_sorted_tuples(
        archive_documents(str(landing_dir), store.bronze.archive)
    ) == [("notes", "stray")]

    session = spark.newSession()
    session.conf.set("spark.sql.autoBroadcastJoinThreshold", "-1")
    documents_df = Store(session, store.root).bronze.documents()
    upstream_plan = (
        documents_df._jdf.queryExecution()
        .executedPlan()
        .toString()
        .partition("MapInArrow read(")[2]
    )
    upstream_plan = "".join(
        line for line in upstream_plan.splitlines() if line.lstrip().startswith(":")
    )
    assert "LeftAnti" in upstream_plan and "body" not in upstream_plan
    assert collect_sorted_tuples(documents_df, "file_name") == [
        ("demand_1.json",),
        ("demand_2.json",),
    ]
    with pytest.raises(PythonException, match="FileNotFoundError"):
        read_document_files(spark, str(landing_dir)).collect()


def test_batch_skips_closed_directories_and_late_empty_files_are_quarantined_once(
    store, folders_listed
):
    for offset, day in enumerate(
        ["2023/05/05", "2024/10/31", "2024/11/01", "2024/11/02", "2024/11/04"]
    ):
        write_landing_file(store, f"{day}/demand_{offset}.json", offset)
    run_document_stream(store)
    assert (
        DocumentFileTracker(store, 2).open_from() == date(2024, 11, 2)
        and "files/2023/05/05/" in folders_listed()
    )

    write_landing_file(store, "2024/11/02/demand_late.json")
    write_landing_file(store, "2023/05/05/demand_very_late.json")
    write_landing_file(store, "9999/01/01/demand_misdated.json", 5)
    run_document_stream(store)
    open_dirs = {
        "",
        "2024/",
        "2024/11/",
        "2024/11/02/",
        "2024/11/04/",
        "9999/",
        "9999/01/",
        "9999/01/01/",
    }
    assert folders_listed() == {
        "pages/",
        *(f"files/{directory}" for directory in open_dirs),
    }
    for _ in range(2):
        run_document_stream(store, sweep_every=1)
    assert DocumentFileTracker(store, 2).open_from() == date(2024, 11, 2)
    assert (
        read_run_log(store) == [(5, 0, 5), (1, 1, 1), (0, 1, 0)]
        and store.taken_files.read().count() == 8
    )


def test_normal_restart_completes_interrupted_full_scan_then_loads_new_files(
    spark, store
):
    write_landing_file(store, "2024/11/20/demand_0.json", 0)
    run_document_stream(store)
    write_landing_file(store, "2024/01/01/demand_1.json", 1)
    failing_store = Store(spark, store.root)
    failing_store.demand.stage = Mock(side_effect=InterruptedError)
    with pytest.raises(StreamingQueryException):
        run_document_stream(failing_store, sweep_every=1)
    write_landing_file(store, "2024/11/20/demand_2.json", 2)
    run_document_stream(store)
    assert collect_sorted_tuples(store.demand.read(), "period_utc") == [
        (hour(0),),
        (hour(1),),
        (hour(2),),
    ]
    assert read_run_log(store) == [(1, 0, 1)] * 3


def test_running_stream_loads_pages_of_an_old_fetch_on_their_arrival_date(spark, store):
    def wait_for_two_batches() -> None:
        target_batch_id = (query.lastProgress.batchId if query.lastProgress else -1) + 2
        while not query.awaitTermination(1) and not (
            query.lastProgress and query.lastProgress.batchId >= target_batch_id
        ):
            pass

    write_landing_file(store, f"{utc_now():%Y/%m/%d}/demand_0.json", 0)
    query = stream_documents(store, options=StreamOptions(every="2 seconds"))
    try:
        wait_for_two_batches()
        ingest_pages(
            store, make_df(spark, API_PAGES, [page_row(page_body([api_record(1)]))])
        )
        wait_for_two_batches()
    finally:
        query.stop()
    assert read_run_log(store) == [(1, 0, 1)] * 2
