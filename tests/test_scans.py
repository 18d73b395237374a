"""Tests for how often jobs scan their input, using synthetic rows and lowered large-load thresholds."""

from collections import Counter

import pytest
from pyspark.sql import functions as F

from tests.builders import (
    EARLY,
    LATE,
    MIDDLE,
    demand_row,
    feed,
    make_df,
    fuel_row,
    hour,
    collect_sorted_tuples,
    feed_row,
    write_inputs,
)
from wattbook.functions.clock import timestamp_to_month_key
from wattbook.functions.tally import to_month_counter, month_counts_agg
from wattbook.operators import revisions
from wattbook.operators.validation import parse_feed_readings
from wattbook.plans import upsert
from wattbook.plans.batch import staged_batch
from wattbook.plans.derive import patch_metrics
from wattbook.schemas import DEMAND, DEMAND_HOURLY, FUELMIX
from wattbook.sources import tables
from wattbook.sources.store import Store


@pytest.fixture(autouse=True)
def as_if_large(monkeypatch):
    monkeypatch.setattr(tables, "BROADCAST_PATCH_BYTES", 0)
    monkeypatch.setattr(upsert, "SMALL_BATCH_ROWS", 0)
    monkeypatch.setattr(revisions, "ROWS_PER_TASK", 20)


def upsert_rows(store, rows, dataset=DEMAND):
    return upsert.upsert(store, dataset, make_df(store.spark, dataset.table, rows))


def regions(mwh: int, fetched_at: str, count: int = 60, offset: int = 0) -> list[tuple]:
    return [
        demand_row(offset, mwh, f"R{i:03d}", stamp=fetched_at) for i in range(count)
    ]


def make_store(spark, root_dir, demand) -> Store:
    return Store(
        spark,
        str(root_dir / "store"),
        write_inputs(root_dir / "base", demand_hourly=demand),
    )


def test_subsequent_merge_reads_each_stored_row_once(spark, tmp_path, monkeypatch):
    store = make_store(spark, tmp_path, regions(1, EARLY))
    rows_read = spark.sparkContext.accumulator(0)
    upsert_rows(store, regions(2, MIDDLE, 30))
    count_reads_udf = F.udf(
        lambda _: rows_read.add(1) is None, "boolean"
    ).asNondeterministic()
    original_scan = store.demand._scan
    monkeypatch.setattr(
        store.demand,
        "_scan",
        lambda *paths: original_scan(*paths).filter(count_reads_udf("region")),
    )
    assert upsert_rows(store, regions(3, LATE)).rows_written == 60
    assert rows_read.value == 60 + 30


def test_skewed_months_are_partitioned_evenly_and_in_order(spark, monkeypatch):
    monkeypatch.setattr(revisions, "ROWS_PER_TASK", 100)
    rows = (
        regions(1, EARLY, 5, -800)
        + regions(1, EARLY, 2000, -1)
        + regions(1, EARLY, 300)
    )
    sharded_df = revisions.in_shards(
        make_df(spark, DEMAND_HOURLY, rows), {202411: 300, 202409: 5, 202410: 2000}
    )
    partition_months = collect_sorted_tuples(
        sharded_df.select(F.spark_partition_id(), timestamp_to_month_key("period_utc"))
    )
    assert (
        max(Counter(partition_id for partition_id, _ in partition_months).values())
        < 140
    )
    assert [month for _, month in partition_months] == [202409] * 5 + [
        202410
    ] * 2000 + [202411] * 300


def test_month_counts_are_exact_across_full_calendar_range(spark):
    months = spark.range(2 * 120_000 + 1).select(
        F.when(F.col("id") > 0, F.col("id") % 120_000).cast("int").alias("m")
    )
    assert to_month_counter(
        months.agg(month_counts_agg(F.col("m"))).first()[0]
    ) == dict.fromkeys(range(120_000), 2)


def test_large_merge_preserves_null_and_duplicate_rows_and_persists_row_counts(
    spark, tmp_path
):
    edge_case_rows = [
        (None, hour(0), 1, "", EARLY),
        *[demand_row(0, None, "A", stamp=None)] * 2,
    ]
    store = make_store(spark, tmp_path, edge_case_rows + regions(1, EARLY))
    assert upsert_rows(store, []).rows_written == 0
    batch = [demand_row(-1, 2, "B"), *regions(2, LATE)]
    assert upsert_rows(store, batch).rows_written == 61
    for table in (store.demand, Store(spark, store.root).demand):
        assert table.rows_in(table.layers_of([202409, 202410, 202411])) == {
            202409: 0,
            202410: 1,
            202411: 123,
        }
        assert collect_sorted_tuples(table.read()) == edge_case_rows + batch


def test_metrics_staleness_check_short_circuits_on_changed_row(
    spark, tmp_path, monkeypatch
):
    store = make_store(spark, tmp_path, [demand_row(0, 1)])
    rows_read = spark.sparkContext.accumulator(0)
    upsert_rows(store, [fuel_row(0, "SUN", 5)], FUELMIX)
    patch_metrics(store)
    upsert_rows(store, [demand_row(0, 1, stamp=MIDDLE)])
    assert store.metrics.is_current()
    upsert_rows(store, regions(2, LATE, 200))
    count_reads_udf = F.udf(
        lambda _: rows_read.add(1) is None, "boolean"
    ).asNondeterministic()
    original_scan = store.demand._scan
    monkeypatch.setattr(
        store.demand,
        "_scan",
        lambda *paths: original_scan(*paths).filter(count_reads_udf("region")),
    )
    assert not store.metrics.is_current()
    assert rows_read.value < 200


def test_staged_batch_clusters_rows_by_dataset_and_validity(spark):
    def make_feed(dataset, kind):
        rows = [
            feed_row(1, value=value, kind=kind, region=region)
            for region in ("A", "B", None)
            for value in ("1", None)
        ]
        return feed(spark, dataset, rows * 2)

    readings = parse_feed_readings(
        make_feed(DEMAND, "D").unionByName(make_feed(FUELMIX, "SUN"))
    )
    with staged_batch(readings, [DEMAND, FUELMIX]) as batch:
        rows_in_file_order = [
            row[1:]
            for row in collect_sorted_tuples(
                batch.readings, "_metadata.row_index", "dataset", "valid", "elements"
            )
        ]
    assert rows_in_file_order == [
        (name, valid, 2)
        for name in ("demand", "fuelmix")
        for valid in [True] * 2 + [False] * 4
    ]
