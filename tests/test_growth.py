"""Scalability tests that exercise the large-load code paths on small synthetic data by lowering size thresholds."""

import math
import random
import statistics

import pyarrow.parquet as pq
import pytest
from pyspark.sql import functions as F

from tests.builders import (
    EARLY,
    LATE,
    MIDDLE,
    demand_row,
    document,
    api_record,
    feed,
    make_df,
    fuel_row,
    hour,
    period,
    region_row,
    collect_sorted_tuples,
    feed_row,
    write_inputs,
)
from wattbook.models import outlook
from wattbook.operators import provenance, revisions, sieve
from wattbook.operators.metrics import derive_metrics
from wattbook.operators.series import daily_demand
from wattbook.plans import batch, upsert
from wattbook.plans.derive import patch_metrics, update_daily_demand
from wattbook.plans.maintenance import compute_table_checksum
from wattbook.plans.transform import transform
from wattbook.queries import conversion, jobs, reporting
from wattbook.schemas import BRONZE_FILES, DEMAND, DEMAND_HOURLY, FUELMIX, GRID_REGIONS
from wattbook.sources import bronze, inputs, tables
from wattbook.sources.inputs import Inputs
from wattbook.sources.store import Store


def get_physical_plan(df) -> str:
    return df._jdf.queryExecution().executedPlan().toString()


def upsert_rows(store, dataset, rows):
    return upsert.upsert(store, dataset, make_df(store.spark, dataset.table, rows))


def spy_on_calls(monkeypatch, target, name: str) -> list[tuple]:
    calls, original = [], getattr(target, name)
    monkeypatch.setattr(
        target, name, lambda *args: calls.append(args) or original(*args)
    )
    return calls


@pytest.fixture
def as_if_large(monkeypatch):
    monkeypatch.setattr(tables, "BROADCAST_PATCH_BYTES", 0)
    monkeypatch.setattr(upsert, "SMALL_BATCH_ROWS", 0)
    monkeypatch.setattr(revisions, "ROWS_PER_TASK", 20)


def test_metrics_are_patched_across_midnight_without_a_broadcast(
    store, monkeypatch, as_if_large
):
    upsert_rows(
        store, DEMAND, [demand_row(offset, 100 + offset) for offset in range(-48, 96)]
    )
    upsert_rows(
        store, FUELMIX, [fuel_row(offset, "SUN", 5) for offset in range(-48, 96)]
    )
    patch_metrics(store)
    upsert_rows(
        store, DEMAND, [demand_row(offset, 7, stamp=LATE) for offset in (-1, 72)]
    )
    update_calls = spy_on_calls(monkeypatch, store.metrics, "update")
    assert patch_metrics(store) == 4
    assert "Broadcast" not in get_physical_plan(update_calls[0][0])
    assert collect_sorted_tuples(store.metrics.read()) == collect_sorted_tuples(
        derive_metrics(store.demand.read(), store.fuelmix.read())
    )


@pytest.mark.parametrize("words, most_others", [(1, 500), (1024, 20)])
def test_changed_days_prefilter_has_no_false_negatives_at_any_size(
    spark, monkeypatch, words, most_others
):
    monkeypatch.setattr(sieve, "MOST_WORDS", words)
    changed_df = make_df(
        spark, DEMAND_HOURLY, [demand_row(24 * day, 1) for day in range(0, 1000, 2)]
    )
    stored_df = make_df(
        spark, DEMAND_HOURLY, [demand_row(24 * day + 23, day) for day in range(1000)]
    )
    matched_days = {
        day
        for (day,) in collect_sorted_tuples(
            stored_df.filter(sieve.changed_days_prefilter(changed_df)), "demand_mwh"
        )
    }
    assert (
        matched_days >= set(range(0, 1000, 2))
        and len(matched_days) <= 500 + most_others
    )


def rows_per_file(df) -> list[int]:
    data_files = (
        file.removeprefix("file://") for file in df.inputFiles() if "/month=" in file
    )
    return [pq.read_metadata(file).num_rows for file in data_files]


def make_multi_region_rows(mwh: int, fetched_at: str, count: int = 300) -> list[tuple]:
    return [demand_row(0, mwh, f"R{i:03d}", stamp=fetched_at) for i in range(count)]


@pytest.fixture
def filled(spark, tmp_path) -> Store:
    return Store(
        spark,
        str(tmp_path / "store"),
        write_inputs(tmp_path / "base", demand_hourly=make_multi_region_rows(1, EARLY)),
    )


def test_large_month_is_compacted_in_parallel(filled, as_if_large):
    upsert_rows(filled, DEMAND, make_multi_region_rows(2, LATE, 100))
    assert filled.demand.fold(everything=True) == [202411]
    assert max(rows_per_file(filled.demand.read())) <= 40
    assert (
        collect_sorted_tuples(filled.demand.read())
        == make_multi_region_rows(2, LATE, 100) + make_multi_region_rows(1, EARLY)[100:]
    )


def test_large_batch_is_merged_in_parallel(store, as_if_large):
    assert (
        upsert_rows(store, DEMAND, make_multi_region_rows(1, EARLY, 600)).rows_written
        == 600
    )
    assert max(rows_per_file(store.demand.read())) <= 40


@pytest.fixture
def revising_files(spark, monkeypatch, as_if_large):
    """Return bronze files with enough revisions to trigger immediate compaction."""
    monkeypatch.setattr(tables, "SMALL_PATCH_BYTES", 0)
    records = [
        api_record(value="2", respondent=region)
        for region, *_ in make_multi_region_rows(2, LATE, 100)
    ]
    return make_df(spark, BRONZE_FILES, [("demand_a.json", document(records, LATE))])


def test_replay_after_parallel_compaction_writes_no_rows(filled, revising_files):
    assert [
        transform(filled, files=revising_files)[DEMAND].rows_upserted for _ in range(2)
    ] == [100, 0]
    assert max(rows_per_file(filled.demand.read())) <= 40


def test_parallel_compaction_preserves_change_tracking(filled, revising_files):
    transform(filled, files=revising_files)
    assert set(collect_sorted_tuples(filled.demand.revalued_since(0))) == {
        row[:2] for row in make_multi_region_rows(2, LATE, 100)
    }
    assert filled.demand.last_batch() == 2 and filled.demand.revalued_since(1).isEmpty()
    assert max(rows_per_file(filled.demand.read())) <= 40


def test_parallel_compaction_preserves_checksum(filled, as_if_large):
    upsert_rows(filled, DEMAND, make_multi_region_rows(2, LATE, 100))
    checksum_before = collect_sorted_tuples(
        compute_table_checksum(filled, "demand_hourly")
    )
    filled.demand.fold(everything=True)
    assert (
        collect_sorted_tuples(compute_table_checksum(filled, "demand_hourly"))
        == checksum_before
    )
    assert max(rows_per_file(filled.demand.read())) <= 40


def test_read_parallelism_scales_with_file_count(spark, tmp_path):
    listing_df = spark.range(1).selectExpr(
        "'demand_a.json' AS path", "'demand_a.json' AS file_name"
    )
    assert ", 500), REPARTITION_BY_NUM" in get_physical_plan(
        bronze.read_listed_files(listing_df, str(tmp_path), 500_000)
    )


def test_window_load_flags_written_rows_without_a_join(spark, tmp_path, as_if_large):
    input_dir = write_inputs(
        tmp_path,
        grid_regions=[region_row()],
        fuelmix_hourly=[fuel_row(offset, "SUN", 1) for offset in (-2, -1)],
        fuel_feed=[feed_row(1, period(-1), "2", "SUN", stamp=LATE)],
    )
    loaded_df = jobs.dataset_window_load(spark, input_dir)
    assert "Join" not in get_physical_plan(loaded_df)
    assert collect_sorted_tuples(loaded_df, "mwh", "written") == [(1, False), (2, True)]


def test_large_table_scan_uses_small_partitions_even_on_one_core(spark, tmp_path):
    session = spark.newSession()
    session.conf.set("spark.sql.files.minPartitionNum", "1")
    df = session.range(3_000_000, numPartitions=6).selectExpr(
        "xxhash64(id) AS demand_mwh"
    )
    df.write.parquet(str(tmp_path / "demand_hourly.parquet"))
    assert Inputs(session, str(tmp_path)).demand.rdd.getNumPartitions() >= 3


def test_large_upsert_prefilters_stored_rows_before_shuffle(
    spark, tmp_path, monkeypatch, as_if_large
):
    stored_rows = [fuel_row(0, "SUN", 1, f"R{i:03d}", stamp=MIDDLE) for i in range(300)]
    store = Store(
        spark,
        str(tmp_path / "store"),
        write_inputs(tmp_path / "base", fuelmix_hourly=stored_rows),
    )
    newer_row = fuel_row(0, "SUN", 2, "R000", stamp=LATE)
    stale_row = fuel_row(0, "SUN", 2, "R001")
    changed_rows_calls = spy_on_calls(monkeypatch, upsert, "changed_rows")
    assert upsert_rows(store, FUELMIX, [newer_row, stale_row]).rows_written == 1
    assert changed_rows_calls[0][0].count() < 30
    assert collect_sorted_tuples(store.fuelmix.read()) == [newer_row, *stored_rows[1:]]


def test_written_rows_are_flagged_without_a_join_after_compaction(
    filled, revising_files
):
    flagged_df = transform(filled, files=revising_files)[DEMAND].merged.with_rest_of(
        filled.demand
    )
    assert "Join" not in get_physical_plan(flagged_df)
    assert (
        collect_sorted_tuples(flagged_df, "demand_mwh", "written")
        == [(1, False)] * 200 + [(2, True)] * 100
    )


def test_reading_large_patches_prefilters_rows_before_shuffle(
    filled, monkeypatch, as_if_large
):
    upsert_rows(filled, DEMAND, make_multi_region_rows(2, MIDDLE, 2))
    upsert_rows(filled, DEMAND, make_multi_region_rows(3, LATE, 1))
    shuffle_calls = spy_on_calls(monkeypatch, tables, "in_shards")
    assert [row[2] for row in collect_sorted_tuples(filled.demand.read())] == [3, 2] + [
        1
    ] * 298
    assert shuffle_calls[0][0].count() < 30


def test_merge_action_join_skips_most_untouched_rows(filled, monkeypatch):
    merge_calls = spy_on_calls(monkeypatch, upsert, "merge")
    result = upsert_rows(filled, DEMAND, make_multi_region_rows(2, LATE, 2))
    assert (
        collect_sorted_tuples(result.table, "demand_mwh", "action")
        == [(1, "untouched")] * 298 + [(2, "updated")] * 2
    )
    assert merge_calls[0][0].count() < 30


def test_forecast_features_are_computed_once_per_week_and_match_reference_means(
    spark, monkeypatch
):
    rng = random.Random(5)
    demand_by_day = {
        day: rng.choice([9, *range(900, 1100, 25)])
        for day in rng.sample(range(-63, 0), 50)
    }
    demand_df = make_df(
        spark,
        DEMAND_HOURLY,
        [demand_row(24 * day, mwh) for day, mwh in demand_by_day.items()],
    )
    fit_calls = spy_on_calls(monkeypatch, outlook, "fit_linear")
    outlook.forecast_week_ahead(
        demand_df, make_df(spark, GRID_REGIONS, [region_row()]), hour(-1), 1.0
    )
    ((training_df, feature_cols, _),) = fit_calls
    assert (
        "lambda"
        not in get_physical_plan(training_df.select(feature_cols)).partition(
            "Generate inline"
        )[0]
    )

    expected = {}
    for day, mwh in demand_by_day.items():
        week_start = day // 7 * 7
        log_demand = {
            past_day: math.log(demand_by_day[past_day])
            for past_day in demand_by_day
            if week_start - 28 <= past_day < week_start
        }
        if (
            log_demand
            and abs(
                math.log(mwh) - (median := statistics.median_high(log_demand.values()))
            )
            < 1
        ):
            inliers = {
                past_day: log_mwh - median
                for past_day, log_mwh in log_demand.items()
                if abs(log_mwh - median) < 1
            }
            same_day_type = [
                past_day
                for past_day in inliers
                if (hour(24 * past_day).weekday() < 5) == (hour(24 * day).weekday() < 5)
            ]
            groups = (
                [week_start - 1],
                range(week_start - 7, week_start),
                inliers,
                range(day - 28, day, 7),
                same_day_type,
            )
            last_day_mean, *other_means = (
                statistics.fmean(
                    [inliers[past_day] for past_day in group if past_day in inliers]
                    or [0]
                )
                for group in groups
            )
            expected[day] = pytest.approx(
                [last_day_mean / (day - week_start + 1), *other_means], abs=1e-12
            )
    assert {
        7 * week + day: means
        for week, day, *means in collect_sorted_tuples(
            training_df, "week", "day", *feature_cols[:5]
        )
    } == expected


def test_revision_impact_crosses_midnight_and_skips_distant_days(
    spark, tmp_path, monkeypatch
):
    input_dir = write_inputs(
        tmp_path,
        demand_hourly=[demand_row(offset, 100) for offset in range(720)],
        fuelmix_hourly=[fuel_row(offset, "SUN", 10) for offset in range(720)],
        demand_feed=[feed_row(1, period(47), "105", stamp=LATE), feed_row(2, "soon")],
        fuel_feed=[feed_row(3, period(240), "12", "SUN", stamp=LATE)],
    )
    impact_calls = spy_on_calls(monkeypatch, provenance, "revision_impact")
    ramps = collect_sorted_tuples(
        conversion.revision_impact(spark, input_dir),
        "period_utc",
        "ramp_mwh_per_h",
        "old_ramp_mwh_per_h",
    )
    assert ramps == [
        (hour(47), 5, 0),
        (hour(48), -5, 0),
        (hour(240), -2, 0),
        (hour(241), 2, 0),
    ]
    assert [merged_df.count() for merged_df in impact_calls[0]] == [96, 96]


def test_daily_demand_is_patched_without_a_broadcast(store, monkeypatch, as_if_large):
    upsert_rows(
        store, DEMAND, [demand_row(offset, 100 + offset) for offset in range(72)]
    )
    update_daily_demand(store)
    upsert_rows(store, DEMAND, [demand_row(47, 7, stamp=LATE)])
    update_calls = spy_on_calls(monkeypatch, store.daily_demand, "update")
    assert update_daily_demand(store) == 1
    assert "Broadcast" not in get_physical_plan(update_calls[0][0])
    assert collect_sorted_tuples(store.daily_demand.read()) == collect_sorted_tuples(
        daily_demand(store.demand.read())
    )


@pytest.fixture
def one_row_group(tmp_path, monkeypatch) -> str:
    """Write 200 documents (one hour, 100 regions) as one oversized row group, which a scan reads in a single task."""
    monkeypatch.setattr(inputs, "TEXT_BYTES_PER_TASK", 2000, raising=False)
    files = [
        (f"{name}_{i}.json", document([api_record(fuel=fuel, respondent=f"R{i:03d}")]))
        for name, fuel in (("demand", None), ("fuelmix", "SUN"))
        for i in range(100)
    ]
    return write_inputs(tmp_path / "landed", bronze_files=files)


def get_max_partition_rows(calls: list[tuple]) -> int:
    return max(
        row_count
        for df, *_ in calls
        for _, row_count in df.groupBy(F.spark_partition_id()).count().collect()
    )


def test_both_replay_passes_repartition_large_row_group(
    spark, monkeypatch, one_row_group
):
    condense_calls = spy_on_calls(monkeypatch, batch, "condense")
    ledger_df = jobs.transform_replay(spark, one_row_group)
    assert (
        collect_sorted_tuples(ledger_df, "pass_no", "rows_received", "rows_upserted")
        == [(1, 100, 100)] * 2 + [(2, 100, 0)] * 2
    )
    assert get_max_partition_rows(condense_calls) <= 25


@pytest.mark.parametrize("portion, shuffled", [(10, True), (10_000, False)])
def test_repartitioning_preserves_all_files_and_skips_shuffle_for_small_input(
    spark, tmp_path, monkeypatch, portion, shuffled
):
    monkeypatch.setattr(inputs, "TEXT_BYTES_PER_TASK", portion)
    files = [
        (None, "{}"),
        ("demand_a.json", None),
        *[("demand_b.json", document([api_record()]))] * 2,
    ]
    files_df = Inputs(
        spark, write_inputs(tmp_path, bronze_files=files)
    ).files_in_portions()
    assert ("Exchange" in get_physical_plan(files_df)) == shuffled
    assert collect_sorted_tuples(files_df) == files


def test_incremental_derive_load_repartitions_large_row_group(
    spark, monkeypatch, one_row_group
):
    condense_calls = spy_on_calls(monkeypatch, batch, "condense")
    assert (
        collect_sorted_tuples(
            jobs.incremental_derive(spark, one_row_group), "net_load_mwh", "recomputed"
        )
        == [(0, True)] * 100
    )
    assert get_max_partition_rows(condense_calls) <= 25


def test_store_checksums_loads_repartition_large_row_group(
    spark, monkeypatch, one_row_group
):
    condense_calls = spy_on_calls(monkeypatch, batch, "condense")
    checksums_df = jobs.store_checksums(spark, one_row_group).filter(
        "table_name = 'metrics_hourly'"
    )
    expected = [("loaded", 100, True), ("replayed", 100, False), ("stored", 0, None)]
    assert (
        collect_sorted_tuples(checksums_df, "state", "row_count", "changed") == expected
    )
    assert get_max_partition_rows(condense_calls) <= 25


@pytest.mark.parametrize("job", [jobs.transform_fuelmix, jobs.transform_demand])
def test_single_dataset_transform_repartitions_large_row_group(
    spark, monkeypatch, one_row_group, job
):
    condense_calls = spy_on_calls(monkeypatch, batch, "condense")
    assert collect_sorted_tuples(job(spark, one_row_group), "region", "written") == [
        (f"R{i:03d}", True) for i in range(100)
    ]
    assert get_max_partition_rows(condense_calls) <= 25


def test_summary_from_stored_metrics_avoids_hourly_join(spark, tmp_path):
    input_dir = write_inputs(
        tmp_path / "base",
        grid_regions=[region_row()],
        demand_hourly=[demand_row(0, 100), demand_row(1, 130), demand_row(2, 900)],
        fuelmix_hourly=[
            fuel_row(0, "SUN", 10),
            fuel_row(1, "SUN", 20),
            fuel_row(1, "COL", 20),
            fuel_row(3, "SUN", 1),
        ],
    )
    store = Store(spark, str(tmp_path / "store"), input_dir)
    patch_metrics(store)
    summary_df = reporting.question_answers(spark, store.with_inputs(input_dir))
    assert not any(
        "Join" in line and "period_utc" in line
        for line in get_physical_plan(summary_df).splitlines()
    )
    assert collect_sorted_tuples(summary_df) == [
        ("NORTH", 75.0, hour(2), 900, 100.0, 90, 20)
    ]


def test_converted_hours_of_a_block_stay_in_one_partition(spark):
    session = spark.newSession()
    session.conf.set("spark.sql.adaptive.coalescePartitions.enabled", "false")
    rows = [feed_row(offset, period(offset)) for offset in (0, 1, 2, 4, 5)] + [
        feed_row(-1, period(4), "7", stamp=LATE)
    ]
    converted_df = revisions.convert_raw_rows(feed(session, DEMAND, rows), DEMAND)
    assert collect_sorted_tuples(converted_df, "period_utc", "demand_mwh") == [
        (hour(n), 7 if n == 4 else 100) for n in (0, 1, 2, 4, 5)
    ]
    assert (
        len(set(collect_sorted_tuples(converted_df.select(F.spark_partition_id()))))
        == 1
    )
