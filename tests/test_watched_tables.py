"""Tests for feed and page streams that discover files by arrival-date directory. All test data is synthetic."""

from datetime import date
from pathlib import Path
from unittest.mock import Mock

import pyarrow.parquet as pq
import pytest
from pyspark.errors import StreamingQueryException

from tests.builders import (
    make_arrow_table,
    api_record,
    hour,
    page_body,
    page_row,
    period,
    collect_sorted_tuples,
    feed_row,
)
from wattbook.cli import main
from wattbook.schemas import API_PAGES, DEMAND, DEMAND_FEED, FUEL_FEED, TableSpec
from wattbook.sources.store import Store
from wattbook.streaming import monitors, tables
from wattbook.streaming.arrivals import WatchOptions, get_file_lateness
from wattbook.streaming.batches import AVAILABLE_NOW, start_batch_stream
from wattbook.streaming.readers import watched_feeds


def deliver(input_dir: Path, spec: TableSpec, name: str, *rows) -> None:
    path = input_dir / f"{spec.name}.parquet" / f"{name}.parquet"
    path.parent.mkdir(parents=True, exist_ok=True)
    pq.write_table(make_arrow_table(spec, rows), path)


def test_files_are_processed_once_and_closed_directories_require_full_scan(
    spark, store, tmp_path, capsys
):
    def run_next_batch(**watch_options) -> list[tuple]:
        processed_rows = []
        source = watched_feeds(tmp_path, watch=WatchOptions(**watch_options))

        def collect_batch(batch_df, _) -> None:
            processed_rows.extend(collect_sorted_tuples(batch_df, "dataset", "row_id"))

        start_batch_stream(
            store, "rows", source, collect_batch, AVAILABLE_NOW
        ).awaitTermination()
        return processed_rows

    deliver(tmp_path, DEMAND_FEED, "2024/11/01/a [1]{b,c}* %20", feed_row(1))
    deliver(tmp_path, FUEL_FEED, "2024/11/10/a", feed_row(2, kind="SUN"))
    assert run_next_batch() == [("demand", 1), ("fuelmix", 2)]
    deliver(tmp_path, DEMAND_FEED, "2024/11/07/closed", feed_row(3))
    deliver(tmp_path, DEMAND_FEED, "2024/11/08/open", feed_row(4))
    deliver(tmp_path, DEMAND_FEED, "undated", feed_row(5))
    assert run_next_batch() == [("demand", 4), ("demand", 5)]
    assert [run_next_batch(sweep_every=1) for _ in range(2)] == [[("demand", 3)], []]

    delayed_files_df = get_file_lateness(store.taken_by("rows-watched")).filter(
        "days_behind > 0"
    )
    assert collect_sorted_tuples(
        delayed_files_df, "arrived", "days_behind", "late"
    ) == [
        (date(2024, 11, 7), 3, True),
        (date(2024, 11, 8), 2, False),
    ]
    assert main(["late-files", "--store", store.root], spark) == 0
    output = capsys.readouterr().out
    assert "closed.parquet" in output and "open.parquet" not in output


def test_failed_batch_retries_same_files_before_processing_new_files(
    spark, store, tmp_path
):
    source = watched_feeds(tmp_path, [DEMAND])
    failing_store = Store(spark, store.root)
    failing_store.demand.stage = Mock(side_effect=InterruptedError)
    deliver(
        tmp_path, DEMAND_FEED, "2024/11/01/a", feed_row(1), feed_row(2, at=period(1))
    )
    with pytest.raises(StreamingQueryException):
        tables.stream_rows(failing_store, source, DEMAND).awaitTermination()
    deliver(tmp_path, DEMAND_FEED, "2024/11/20/a", feed_row(3, at=period(2)))
    tables.stream_rows(store, source, DEMAND).awaitTermination()
    assert collect_sorted_tuples(store.demand.read(), "period_utc") == [
        (hour(0),),
        (hour(1),),
        (hour(2),),
    ]
    assert [
        row_count
        for _, row_count in collect_sorted_tuples(
            store.ledger.read(), "run_id", "rows_upserted"
        )
    ] == [2, 1]


def test_cli_tracks_fetch_progress_across_arrival_dates(spark, store, tmp_path):
    command = [
        "stream",
        "fetch-progress",
        "--by-arrival",
        "--store",
        store.root,
        "--inputs",
        str(tmp_path),
    ]
    for page_no, status in enumerate(["partial", "complete"]):
        body = page_body([api_record(page_no)], "2")
        pages = (
            page_row(body, page_no, run_id)
            for run_id in ("20241110T230000-a", "no date")
        )
        deliver(tmp_path, API_PAGES, f"2024/11/1{page_no}/a", *pages)
        assert main(command, spark) == 0
        assert (
            collect_sorted_tuples(monitors.fetch_progress(store), "pages", "status")
            == [(page_no + 1, status)] * 2
        )
