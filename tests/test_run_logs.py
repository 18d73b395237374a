"""Tests for log lookups by run ID. All pages are synthetic."""

from datetime import date, datetime, timezone
from pathlib import Path

from tests.builders import (
    api_record,
    make_df,
    page_body,
    page_row,
    collect_sorted_tuples,
)
from wattbook.plans import ingest
from wattbook.schemas import API_PAGES
from wattbook.sources.inputs import literal_dataframe
from wattbook.sources.logs import run_day


def test_run_day_parses_only_valid_date_prefixes(spark):
    expected_days = {
        "20241102T061007-a": date(2024, 11, 2),
        "20241399T000000": None,
        "00000101T00": None,
        "x20241102T": None,
    }
    run_ids = literal_dataframe(
        spark, [{"run_id": run_id} for run_id in expected_days], "run_id string"
    )
    assert dict(run_ids.select("run_id", run_day()).collect()) == expected_days


def test_ingest_prunes_logs_of_older_runs_and_reads_its_own_earlier_partitions(
    spark, store, monkeypatch
):
    def ingest_page_on_day(day: int, run_id: str, page_no: int) -> None:
        monkeypatch.setattr(
            ingest, "utc_now", lambda: datetime(2024, 11, day, tzinfo=timezone.utc)
        )
        page = page_row(page_body([api_record(page_no)], "2"), page_no, run_id)
        ingest.ingest_pages(store, make_df(spark, API_PAGES, [page]))

    old_run_id = "20241101T060000-a"
    new_run_id = "20241110T060000-b"
    ingest_page_on_day(1, old_run_id, 0)
    original_files = {
        path: path.read_bytes()
        for path in Path(store.root).glob("*/log_day=*/loose/*.parquet")
    }
    assert {path.parents[2].name for path in original_files} == {
        "ingested_pages",
        "run_ledger",
    }
    for path in original_files:
        path.write_text(
            "Damaged on purpose, so that a job which opens this file fails."
        )
    for day, page_no in ((10, 0), (12, 1), (15, 1)):
        ingest_page_on_day(day, new_run_id, page_no)
    for path, content in original_files.items():
        path.write_bytes(content)

    assert collect_sorted_tuples(store.ledger.read(), "run_id", "stage") == [
        (old_run_id, "ingest_failed"),
        (new_run_id, "ingest"),
    ]
    assert [day.day for day in store.ledger.days()] == [1, 10, 12]
    assert collect_sorted_tuples(store.ingested_pages.read(), "run_id", "page_no") == [
        (old_run_id, 0),
        (new_run_id, 0),
        (new_run_id, 1),
    ]
