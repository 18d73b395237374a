import shutil
from pathlib import Path
from unittest.mock import Mock

import pyarrow.parquet as pq
import pytest
from pyspark.sql import functions as F

from tests.builders import (
    EARLY,
    LATE,
    MIDDLE,
    make_arrow_table,
    demand_row,
    make_df,
    fuel_row,
    hour,
    collect_dicts,
    collect_sorted_tuples,
    write_inputs,
)
from wattbook.functions.clock import to_utc_date, timestamp_to_month_key
from wattbook.functions.flags import FlagRules
from wattbook.operators.audit import checksum
from wattbook.operators.revisions import in_shards
from wattbook.plans.maintenance import (
    compute_table_checksum,
    migrate_flags_column,
    repair_flags,
)
from wattbook.plans.upsert import upsert
from wattbook.queries.conversion import table_checksum, upsert_demand
from wattbook.queries.jobs import store_checksums
from wattbook.schemas import (
    BRONZE_FILES,
    DEMAND,
    DEMAND_HOURLY,
    FUELMIX,
    FUELMIX_HOURLY,
    METRICS_HOURLY,
    QUARANTINE,
    TableSpec,
)
from wattbook.session import DEFAULT_SPARK_CONF, apply_default_conf
from wattbook.sources import tables
from wattbook.sources.folders import ConcurrentWriteError, StagedVersion
from wattbook.sources.inputs import Inputs
from wattbook.sources.scratch import scratch_folder, temporary_table
from wattbook.sources.store import Store

OCTOBER_HOUR_OFFSET = -1


def put(store, *rows):
    return upsert(store, DEMAND, make_df(store.spark, DEMAND_HOURLY, rows))


def test_upsert_assigns_each_merge_action(store):
    put(store, *(demand_row(offset, 10, stamp=MIDDLE) for offset in range(1, 7)))
    result = put(
        store,
        demand_row(0, 20),
        demand_row(1, 10, stamp=LATE),
        demand_row(2, 20, stamp=MIDDLE),
        demand_row(3, 10, flags="new", stamp=MIDDLE),
        demand_row(4, 10, stamp=MIDDLE),
        demand_row(5, 20, stamp=EARLY),
    )
    assert result.rows_written == 4
    assert [row[2:] for row in collect_sorted_tuples(result.table)] == [
        (20, "", EARLY, "inserted"),
        (10, "", LATE, "updated"),
        (20, "", MIDDLE, "repaired"),
        (10, "new", MIDDLE, "repaired"),
        (10, "", MIDDLE, "replayed"),
        (10, "", MIDDLE, "stale"),
        (10, "", MIDDLE, "untouched"),
    ]
    assert collect_sorted_tuples(store.demand.read()) == collect_sorted_tuples(
        result.table.drop("action")
    )


def test_upsert_ignores_stale_fetch_after_timestamp_only_update(store):
    put(store, demand_row(0, 10, stamp=EARLY))
    put(store, demand_row(0, 10, stamp=LATE))
    assert put(store, demand_row(0, 99, stamp=MIDDLE)).rows_written == 0
    assert collect_sorted_tuples(store.demand.read(), "demand_mwh") == [(10,)]


def test_fuelmix_merge_key_includes_fuel_type(spark, store):
    upsert(
        store,
        FUELMIX,
        make_df(spark, FUELMIX_HOURLY, [fuel_row(0, "SUN", 1), fuel_row(0, "NG", 2)]),
    )
    revision_df = make_df(spark, FUELMIX_HOURLY, [fuel_row(0, "SUN", 5, stamp=LATE)])
    assert [upsert(store, FUELMIX, revision_df).rows_written for _ in range(2)] == [
        1,
        0,
    ]
    assert collect_sorted_tuples(
        store.fuelmix.read(), "fueltype", "generation_mwh"
    ) == [("NG", 2), ("SUN", 5)]


def count_rows_by_file(directory: str) -> dict[Path, int]:
    return {
        path: pq.read_metadata(path).num_rows
        for path in Path(directory).rglob("*.parquet")
    }


def test_upsert_writes_only_changed_rows_and_no_files_on_replay(store, monkeypatch):
    put(
        store,
        demand_row(OCTOBER_HOUR_OFFSET, 1),
        *(demand_row(offset, 1) for offset in range(50)),
    )
    counts_before = count_rows_by_file(store.root)
    batch = [demand_row(OCTOBER_HOUR_OFFSET, 1), demand_row(0, 2, stamp=LATE)]
    actions = collect_sorted_tuples(put(store, *batch).table, "period_utc", "action")
    assert actions[:2] == [(hour(-1), "replayed"), (hour(0), "updated")]
    ((patch_path, row_count),) = (
        count_rows_by_file(store.root).items() - counts_before.items()
    )
    assert (row_count, pq.read_schema(patch_path).names) == (
        1,
        [*DEMAND_HOURLY.columns, *tables.LINEAGE],
    )
    assert store.demand.superseded() == []

    monkeypatch.setattr(StagedVersion, "discard", Mock())
    assert put(store, *batch).rows_written == 0
    assert count_rows_by_file(store.root) == counts_before | {patch_path: 1}


@pytest.mark.parametrize("on_a_base", [False, True])
def test_patches_are_compacted_over_threshold_or_on_request(
    spark, tmp_path, monkeypatch, on_a_base
):
    monkeypatch.setattr(tables, "MOST_PATCHES", 2)
    unchanged_rows = [demand_row(OCTOBER_HOUR_OFFSET, 1), demand_row(0, 1)]
    base_dir = (
        write_inputs(tmp_path / "base", demand_hourly=unchanged_rows)
        if on_a_base
        else None
    )
    store = Store(spark, str(tmp_path / "store"), base_dir)
    put(store, *unchanged_rows)

    def upsert_and_count_layers(mwh: int) -> int:
        put(store, demand_row(1, mwh))
        assert collect_sorted_tuples(store.demand.read()) == [
            *unchanged_rows,
            demand_row(1, mwh),
        ]
        return len(
            {Path(file).parent for file in store.demand.read([202411]).inputFiles()}
        )

    assert [upsert_and_count_layers(mwh) for mwh in (9, 3, 7, 5)] == [2, 3, 1, 2]
    assert [
        store.demand.fold(),
        store.demand.fold(everything=True),
        store.demand.fold(True),
    ] == [[], [202411], []]
    monkeypatch.setattr(tables, "SMALL_PATCH_BYTES", 0)
    assert upsert_and_count_layers(4) == 1


def test_upsert_writes_each_region_day_to_one_file(spark, tmp_path):
    session = spark.newSession()
    session.conf.set("spark.sql.adaptive.coalescePartitions.enabled", "false")
    store = Store(session, str(tmp_path))
    rows = [
        fuel_row(offset, fuel, 1) for fuel in ("SUN", "NG") for offset in range(240)
    ]
    upsert(store, FUELMIX, make_df(session, FUELMIX_HOURLY, rows))
    day_files_df = (
        store.fuelmix.read()
        .select(to_utc_date("period_utc"), F.input_file_name().alias("file"))
        .distinct()
    )
    assert (
        day_files_df.count() == 10
        and day_files_df.select("file").distinct().count() > 1
    )


def test_file_count_does_not_scale_with_tasks_times_months(spark, store):
    session = spark.newSession()
    session.conf.set("spark.sql.shuffle.partitions", "6000")
    regions_df = session.range(100).select(F.hex("id").alias("region"))
    year_df = regions_df.withColumn(
        "period_utc", F.explode(F.lit([hour(24 * day) for day in range(0, 365, 2)]))
    )
    shards_df = in_shards(year_df).select(
        "_shard", timestamp_to_month_key("period_utc")
    )
    shard_months = set(collect_sorted_tuples(shards_df))
    assert 4000 < len(shard_months) == len({shard for shard, _ in shard_months}) <= 6000

    two_months_df = make_df(
        spark,
        METRICS_HOURLY,
        [("NORTH", hour(offset), 0.5, 1, 1) for offset in range(-20, 20)],
    )
    store.metrics.replace(two_months_df)
    assert len(store.metrics.read().inputFiles()) == 2


def test_default_conf_preserves_user_settings(spark):
    session = spark.newSession()
    session.conf.set("spark.sql.files.openCostInBytes", "99")
    assert {
        key: apply_default_conf(session).conf.get(key) for key in DEFAULT_SPARK_CONF
    } == DEFAULT_SPARK_CONF | {"spark.sql.files.openCostInBytes": "99"}


def test_reader_batch_size_is_reduced_only_for_raw_page_tables(spark, tiny):
    inputs = Inputs(spark.newSession(), tiny)

    def get_batch_size_after_read(spec: TableSpec) -> str:
        inputs.read(spec)
        return inputs.spark.conf.get("spark.sql.parquet.columnarReaderBatchSize")

    assert [
        get_batch_size_after_read(DEMAND_HOURLY),
        get_batch_size_after_read(BRONZE_FILES),
    ] == ["4096", "256"]


def test_failed_write_leaves_table_unchanged(spark, store, monkeypatch):
    put(store, demand_row(OCTOBER_HOUR_OFFSET, 1), demand_row(0, 1))
    rows_before = collect_sorted_tuples(store.demand.read())

    failing_df = store.demand.read().withColumn(
        "demand_mwh", F.raise_error("a task fails").cast("long")
    )
    with pytest.raises(Exception, match="a task fails"):
        store.demand.replace(failing_df)
    with monkeypatch.context() as patch:
        patch.setattr(StagedVersion, "publish", Mock(side_effect=InterruptedError))
        with pytest.raises(InterruptedError):
            put(store, demand_row(0, 2, stamp=LATE))
    assert collect_sorted_tuples(store.demand.read()) == rows_before
    assert store.demand.superseded() == []
    assert put(store, demand_row(0, 2, stamp=LATE)).rows_written == 1
    assert [Path(path).name[:10] for path in store.demand.superseded()] == [
        "v000000002",
        "v000000003",
    ]
    store.demand.fold(everything=True)
    _, _, compacted_patch, replaced_partition = (
        Path(path).name for path in store.demand.superseded()
    )
    assert (compacted_patch[:10], replaced_partition) == ("v000000004", "month=202411")


def test_superseded_paths_exclude_live_files(spark, tmp_path):
    base_dir = write_inputs(tmp_path / "base", demand_hourly=[demand_row(-1000, 1)])
    table = Store(spark, str(tmp_path / "store"), base_dir).demand
    table.replace(make_df(spark, DEMAND_HOURLY, [demand_row(0, 2)]))
    for mwh in (3, 4):
        table.replace_months(make_df(spark, DEMAND_HOURLY, [demand_row(0, mwh)]))
    superseded_paths = {path.removeprefix("file:") for path in table.superseded()}
    assert len(superseded_paths) == 2

    def ignore_superseded(directory: str, names: list[str]) -> list[str]:
        return [name for name in names if f"{directory}/{name}" in superseded_paths]

    shutil.copytree(tmp_path / "store", tmp_path / "retained", ignore=ignore_superseded)
    assert collect_sorted_tuples(
        Store(spark, str(tmp_path / "retained")).demand.read()
    ) == [demand_row(0, 4)]


def test_publish_fails_after_concurrent_write(spark, store):
    staged_version, _ = store.demand.stage(
        make_df(spark, DEMAND_HOURLY, [demand_row(0, 1)])
    )
    put(store, demand_row(1, 2))
    with pytest.raises(ConcurrentWriteError):
        staged_version.publish()
    assert collect_sorted_tuples(store.demand.read()) == [demand_row(1, 2)]


def test_replace_drops_absent_partitions_and_can_truncate_table(spark, tmp_path):
    base_dir = write_inputs(tmp_path / "base", demand_hourly=[demand_row(-1000, 1)])
    table = Store(spark, str(tmp_path / "store"), base_dir).demand
    table.replace_months(
        make_df(spark, DEMAND_HOURLY, [demand_row(OCTOBER_HOUR_OFFSET, 2)])
    )
    snapshot_df = table.read()
    assert table.replace(make_df(spark, DEMAND_HOURLY, [demand_row(0, 3)])) == 1
    assert collect_sorted_tuples(table.read(), "demand_mwh") == [(3,)]
    assert table.replace(make_df(spark, DEMAND_HOURLY, [])) == 0
    assert table.read().count() == 0
    assert collect_sorted_tuples(snapshot_df, "demand_mwh") == [(1,), (2,)]


def test_store_persists_base_path_and_rejects_different_base(spark, tmp_path):
    root = str(tmp_path / "store")
    base_dir = write_inputs(tmp_path / "bäse", demand_hourly=[demand_row(0, 1)])
    with pytest.raises(ValueError, match="does not exist"):
        Store(spark, root, f"{base_dir}-mistyped")
    Store(spark, root, base_dir)
    assert (
        Store(spark, root).demand.read().count()
        == Store(spark, root, f"{base_dir}/").demand.read().count()
        == 1
    )
    with pytest.raises(ValueError, match="carries on from"):
        Store(spark, root, write_inputs(tmp_path / "other"))


def test_upsert_supports_min_and_max_years(store):
    boundary_timestamps = [
        hour().replace(year=1, month=1),
        hour().replace(year=9999, month=12, day=31, hour=23),
    ]
    rows = [("NORTH", timestamp, 1, "", EARLY) for timestamp in boundary_timestamps]
    assert [put(store, *rows).rows_written for _ in range(2)] == [2, 0]
    assert collect_sorted_tuples(store.demand.read()) == rows


def test_append_new_inserts_only_new_keys_and_preserves_existing_rows(spark, tmp_path):
    base_dir = write_inputs(
        tmp_path / "base", quarantine=[("old", EARLY, "{}", "first")]
    )
    quarantine = Store(spark, str(tmp_path / "store"), base_dir).quarantine
    incoming_df = make_df(
        spark,
        QUARANTINE,
        [("new", EARLY, "{}", "second"), ("new", LATE, "{}", "second")],
    )
    assert [quarantine.append_new(incoming_df)["rows"] for _ in range(2)] == [1, 0]
    assert collect_sorted_tuples(quarantine.read()) == [
        ("new", LATE, "{}", "second"),
        ("old", EARLY, "{}", "first"),
    ]


def test_missing_flags_column_reads_as_empty_and_migration_is_idempotent(
    spark, tmp_path
):
    table_dir = tmp_path / "base" / "demand_hourly.parquet"
    table_dir.mkdir(parents=True)
    legacy_table = make_arrow_table(
        DEMAND_HOURLY, [demand_row(OCTOBER_HOUR_OFFSET, -5)]
    ).drop_columns("quality_flags")
    pq.write_table(legacy_table, table_dir / "old.parquet")
    pq.write_table(
        make_arrow_table(DEMAND_HOURLY, [demand_row(0, 5, flags="kept")]),
        table_dir / "new.parquet",
    )
    table = Store(spark, str(tmp_path / "store"), str(table_dir.parent)).demand
    expected = [demand_row(OCTOBER_HOUR_OFFSET, -5), demand_row(0, 5, flags="kept")]
    assert collect_sorted_tuples(table.read()) == expected
    assert [migrate_flags_column(table), migrate_flags_column(table)] == [[202410], []]
    assert collect_sorted_tuples(table.read_as_stored()) == expected


def test_flag_repair_applies_rules_and_is_idempotent(spark, tmp_path):
    demand = [demand_row(0, 0, flags=None), demand_row(1, 5)]
    fuelmix = [fuel_row(0, "UES", -3, flags="negative_generation")]
    base_dir = write_inputs(
        tmp_path / "base", demand_hourly=demand, fuelmix_hourly=fuelmix
    )
    store = Store(spark, str(tmp_path / "store"), base_dir)
    rules = FlagRules(storage_fuels=("BAT", "UES"))
    assert collect_sorted_tuples(
        repair_flags(store, rules), "kind", "old_flags", "new_flags"
    ) == [
        ("D", "", "nonpositive_demand"),
        ("UES", "negative_generation", "storage_charging"),
    ]
    assert collect_sorted_tuples(store.demand.read()) == [
        demand_row(0, 0, flags="nonpositive_demand"),
        demand_row(1, 5),
    ]
    assert collect_sorted_tuples(store.fuelmix.read()) == [
        fuel_row(0, "UES", -3, flags="storage_charging")
    ]
    assert repair_flags(store, rules).count() == 0


def test_checksum_depends_on_content_not_order_or_partitioning(spark):
    def compute_digest(rows, num_partitions=1):
        return (
            checksum(make_df(spark, DEMAND_HOURLY, rows).repartition(num_partitions))
            .first()
            .checksum
        )

    first, second = demand_row(0, 1), demand_row(1, 2)
    assert compute_digest([first, second]) == compute_digest(
        [second, first], num_partitions=3
    )
    variants = [
        [],
        [first],
        [first, second],
        [first, first, second],
        [first, second, second],
        [demand_row(0, 2), demand_row(1, 1)],
        [demand_row(0, 1, flags="x", stamp=None)],
        [demand_row(0, 1, flags=None, stamp="x")],
    ]
    assert len({compute_digest(rows) for rows in variants}) == len(variants)


def test_checksum_changes_on_merge_but_not_on_replay(spark, tiny):
    checksums = {
        (row["table_name"], row["state"]): row
        for row in collect_dicts(table_checksum(spark, tiny))
    }
    for table in ("demand_hourly", "fuelmix_hourly"):
        assert [
            checksums[table, state]["changed"]
            for state in ("stored", "merged", "replayed")
        ] == [None, True, False]
        assert (
            checksums[table, "stored"]["row_count"]
            == pq.read_metadata(f"{tiny}/{table}.parquet").num_rows
        )
    written = checksum(upsert_demand(spark, tiny).drop("action")).first()
    merged = checksums["demand_hourly", "merged"]
    assert (merged["row_count"], merged["checksum"]) == tuple(written)


def test_replaying_transform_and_derive_changes_only_the_ledger(spark, tiny, store):
    checksums = {
        (row["table_name"], row["state"]): row
        for row in collect_dicts(store_checksums(spark, tiny))
    }
    assert len(checksums) == 15
    for name in (table.spec.name for table in store.main_tables):
        stored, loaded, replayed = (
            checksums[name, state] for state in ("stored", "loaded", "replayed")
        )
        assert (stored["changed"], loaded["changed"], replayed["changed"]) == (
            None,
            True,
            name == "run_ledger",
        )
    assert stored["row_count"] == loaded["row_count"] - 3 == replayed["row_count"] - 6
    assert stored["checksum"] == checksum(Inputs(spark, tiny).ledger).first().checksum
    with pytest.raises(
        ValueError,
        match="demand_hourly, fuelmix_hourly, metrics_hourly, quarantine, run_ledger",
    ):
        compute_table_checksum(store, "ledger")


def test_scratch_folder_requires_shared_checkpoint_dir_on_cluster():
    cluster_session = Mock()
    cluster_session.sparkContext.master = "yarn"
    cluster_session.sparkContext.getCheckpointDir.return_value = None
    cluster_session.conf.get.return_value = "hdfs:///shared/"
    assert scratch_folder(cluster_session, "work").startswith("hdfs:///shared/work-")
    cluster_session.conf.get.return_value = None
    with pytest.raises(RuntimeError, match="spark.checkpoint.dir"):
        scratch_folder(cluster_session, "work")


def test_temporary_table_is_deleted_on_context_exit(spark):
    with temporary_table(spark.range(3), "numbers") as temp_df:
        assert temp_df.count() == 3
        table_dir = Path(temp_df.inputFiles()[0].removeprefix("file://")).parent
        assert table_dir.exists()
    assert not table_dir.exists() and table_dir.parent.exists()
