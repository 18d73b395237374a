import gzip
import os
from pathlib import Path
from unittest.mock import Mock

import pyarrow.parquet as pq
import pytest
from pyspark.errors import StreamingQueryException

from tests.builders import (
    EARLY,
    LATE,
    MIDDLE,
    make_arrow_table,
    demand_row,
    document,
    api_record,
    make_df,
    fuel_row,
    hour,
    page_body,
    page_row,
    period,
    collect_sorted_tuples,
    feed_row,
    write_inputs,
)
from wattbook.operators.metrics import derive_metrics
from wattbook.plans.derive import update_daily_demand
from wattbook.plans.ingest import ingest_pages
from wattbook.schemas import API_PAGES, DEMAND, FUELMIX, TableSpec
from wattbook.sources.store import Store
from wattbook.streaming import monitors, tables
from wattbook.streaming.batches import StreamOptions
from wattbook.streaming.readers import read_feed_stream, read_table_stream


class ParquetSourceDir:
    """Source directory for a Parquet file stream."""

    def __init__(self, root: Path, spec: TableSpec):
        self.spec, self.folder = spec, root / spec.name
        self.folder.mkdir()

    def deliver(self, *rows) -> Path:
        path = self.folder / f"{len(list(self.folder.iterdir()))}.parquet"
        pq.write_table(make_arrow_table(self.spec, rows), self.folder / ".arriving")
        return (self.folder / ".arriving").rename(path)


@pytest.fixture
def demand(tmp_path) -> ParquetSourceDir:
    return ParquetSourceDir(tmp_path, DEMAND.feed)


@pytest.fixture
def fuel(tmp_path) -> ParquetSourceDir:
    return ParquetSourceDir(tmp_path, FUELMIX.feed)


@pytest.fixture
def both(spark, demand, fuel):
    return read_feed_stream(spark, DEMAND, demand.folder).unionByName(
        read_feed_stream(spark, FUELMIX, fuel.folder)
    )


def test_document_stream_does_not_reprocess_landed_files_on_restart(spark, store):
    def run_document_stream():
        tables.stream_documents(store).awaitTermination()

    run_document_stream()
    landing_dir = Path(store.bronze.files_folder)
    (landing_dir / "demand_1.json.gz").write_bytes(
        gzip.compress(document([api_record(0, "2"), 17], MIDDLE).encode())
    )
    (landing_dir / "fuelmix_1.json.gz").write_bytes(b"made up for the test: not gzip")
    run_document_stream()
    pages = [
        page_row(page_body([api_record(0, "1"), api_record(-20_000, "5")]), stamp=EARLY)
    ]
    ingest_pages(store, make_df(spark, API_PAGES, pages))
    run_document_stream()
    run_document_stream()

    assert collect_sorted_tuples(store.demand.read(), "period_utc", "demand_mwh") == [
        (hour(-20_000), 5),
        (hour(0), 2),
    ]
    assert collect_sorted_tuples(store.quarantine.read(), "error") == [
        ("file: unreadable",),
        ("row: not an object",),
    ]
    ledger_df = store.ledger.read().filter("stage = 'transform_demand'")
    assert [
        row[1:]
        for row in collect_sorted_tuples(
            ledger_df, "run_id", "rows_received", "rows_upserted"
        )
    ] == [(2, 1), (2, 1)]


def test_empty_file_is_quarantined_once_even_without_other_new_files(store):
    landing_dir = Path(store.bronze.files_folder) / "today"
    landing_dir.mkdir(parents=True)
    names = ["demand_06:00.json", "fuelmix_1.json.gz"]
    for count, name in enumerate(names, 1):
        (landing_dir / name).touch()
        for _ in range(2):
            tables.stream_documents(store).awaitTermination()
        assert collect_sorted_tuples(store.quarantine.read(), "raw") == [
            (f'{{"bronze_file":"{file_name}"}}',) for file_name in names[:count]
        ]
    assert store.ledger.read().groupBy().sum("rows_quarantined").first()[0] == 2


def test_single_late_row_does_not_rewrite_month_partition(store, demand, fuel, both):
    def run_and_count_rows_on_disk() -> list[int]:
        tables.stream_metrics(store, both).awaitTermination()
        update_daily_demand(store)
        files_per_table = (
            Path(table.folder).rglob("*.parquet")
            for table in (store.demand, store.metrics, store.daily_demand)
        )
        return [
            sum(pq.read_metadata(path).num_rows for path in paths)
            for paths in files_per_table
        ]

    demand.deliver(*(feed_row(n, period(n), "100") for n in range(-48, 48)))
    fuel.deliver(*(feed_row(n, period(n), "10", "SUN") for n in range(-48, 48)))
    assert run_and_count_rows_on_disk() == [96, 96, 4]
    for _ in range(2):
        demand.deliver(feed_row(99, period(-30), "130", stamp=LATE))
        assert run_and_count_rows_on_disk() == [96 + 1, 96 + 2, 4 + 1]
    assert collect_sorted_tuples(store.metrics.read()) == collect_sorted_tuples(
        derive_metrics(store.demand.read(), store.fuelmix.read())
    )
    assert collect_sorted_tuples(store.daily_demand.read(), "peak_mwh") == [
        (100,),
        (100,),
        (100,),
        (130,),
    ]


def test_stream_processes_files_regardless_of_modification_time(spark, store, fuel):
    stream_df = read_feed_stream(spark, FUELMIX, fuel.folder)
    fuel.deliver(feed_row(1, kind="SUN", value="1"), feed_row(2, kind="SUN", value="?"))
    query = tables.stream_rows(
        store, stream_df, FUELMIX, StreamOptions(every="100 milliseconds")
    )
    try:
        query.processAllAvailable()
    finally:
        query.stop()
    backdated_path = fuel.deliver(
        feed_row(3, kind="SUN", value="-4"), feed_row(2, kind="SUN", value="?")
    )
    os.utime(backdated_path, (10**9, 10**9))
    tables.stream_rows(store, stream_df, FUELMIX).awaitTermination()
    assert collect_sorted_tuples(
        store.fuelmix.read(), "generation_mwh", "quality_flags"
    ) == [(-4, "negative_generation")]
    assert store.quarantine.read().count() == 1


def test_late_revision_updates_ramp_across_month_boundary_after_retry(
    spark, store, demand, fuel, both
):
    offsets = (-745, -744, -1, 0)
    demand.deliver(
        *(feed_row(n, period(n), "100") for n in offsets), feed_row(9, "9999-12-31T23")
    )
    tables.stream_metrics(store, both).awaitTermination()
    assert store.metrics.read().count() == 0
    fuel.deliver(*(feed_row(n, period(n), "10", "SUN") for n in offsets))
    tables.stream_metrics(store, both).awaitTermination()

    demand.deliver(feed_row(10, period(-1), "130", stamp=LATE))
    failing_store = Store(spark, store.root)
    failing_store.metrics.stage = Mock(side_effect=InterruptedError)
    with pytest.raises(StreamingQueryException):
        tables.stream_metrics(failing_store, both).awaitTermination()
    tables.stream_metrics(store, both).awaitTermination()

    metrics = collect_sorted_tuples(
        store.metrics.read(), "period_utc", "net_load_mwh", "ramp_mwh_per_h"
    )
    assert [row[1:] for row in metrics] == [(90, None), (90, 0), (120, None), (90, -30)]
    ledger_keys = collect_sorted_tuples(store.ledger.read(), "run_id", "stage")
    assert len(ledger_keys) == len(set(ledger_keys)) == 6


def test_new_streams_backfill_derived_tables_from_existing_data(
    spark, tmp_path, demand, both
):
    history = {
        "demand_hourly": [demand_row(-5000, 9)],
        "fuelmix_hourly": [fuel_row(-5000, "WND", 2)],
    }
    store = Store(
        spark, str(tmp_path / "store"), write_inputs(tmp_path / "base", **history)
    )
    demand.deliver(feed_row(1, period(0), "3"))
    tables.stream_metrics(store, both).awaitTermination()
    tables.stream_daily_demand(store, both).awaitTermination()
    assert collect_sorted_tuples(
        store.metrics.read(), "period_utc", "net_load_mwh"
    ) == [(hour(-5000), 7)]
    assert collect_sorted_tuples(
        store.daily_demand.read(), "peak_hour", "peak_mwh"
    ) == [(hour(-5000), 9), (hour(0), 3)]


def test_revision_lowers_daily_peak(spark, store, demand):
    def run_and_collect_daily_stats():
        tables.stream_daily_demand(
            store, read_feed_stream(spark, DEMAND, demand.folder)
        ).awaitTermination()
        return [row[2:] for row in collect_sorted_tuples(store.daily_demand.read())]

    demand.deliver(feed_row(1, period(0), "3"), feed_row(2, period(1), "90"))
    assert run_and_collect_daily_stats() == [(2, 46, hour(1), 90)]
    demand.deliver(
        feed_row(3, period(1), "2", stamp=LATE), feed_row(2, period(1), "90")
    )
    assert run_and_collect_daily_stats() == [(2, 2, hour(0), 3)]


def test_reject_rate_deduplicates_rows(store, demand, fuel, both):
    invalid_row = feed_row(63, value="?")
    demand.deliver(invalid_row, feed_row(-1, value="0"), feed_row(2**63 - 1))
    monitors.stream_reject_rate(store, both).awaitTermination()
    demand.deliver(invalid_row, invalid_row, feed_row(64))
    fuel.deliver(feed_row(63, kind="BAT", value="-1"))
    monitors.stream_reject_rate(store, both).awaitTermination()
    assert collect_sorted_tuples(monitors.reject_rates(store)) == [
        ("demand", EARLY, 4, 1, 1, 0.25),
        ("fuelmix", EARLY, 1, 0, 1, 0.0),
    ]


def test_fetch_status_handles_out_of_order_pages(spark, store, tmp_path):
    source = ParquetSourceDir(tmp_path, API_PAGES)

    def stream_pages_and_get_progress(*pages):
        source.deliver(*pages)
        monitors.stream_fetch_progress(
            store, read_table_stream(spark, API_PAGES, source.folder)
        ).awaitTermination()
        return [
            row[2:] for row in collect_sorted_tuples(monitors.fetch_progress(store))
        ]

    second_page = page_row(page_body([api_record()], "3"), 1)
    assert stream_pages_and_get_progress(second_page) == [(1, 1, 3, "partial")]
    assert stream_pages_and_get_progress(
        second_page, page_row(page_body([api_record()] * 2, "4"), 0)
    ) == [(2, 3, 3, "complete")]
    assert stream_pages_and_get_progress(page_row(None, 2)) == [(3, 3, 3, "aborted")]
