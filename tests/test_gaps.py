from unittest.mock import Mock

import pytest

from tests.builders import (
    LATE,
    demand_row,
    fuel_row,
    hour,
    period,
    region_row,
    collect_sorted_tuples,
    feed_row,
    write_inputs,
)
from wattbook.operators.coverage import coverage_gaps
from wattbook.operators.selection import LoadWindow
from wattbook.plans.derive import derive
from wattbook.plans.gaps import repair_gaps
from wattbook.plans.ingest import ingest_rows
from wattbook.plans.runs import Run
from wattbook.sources.inputs import Inputs
from wattbook.sources.store import Store


@pytest.fixture(scope="module")
def inputs(spark, tmp_path_factory) -> Inputs:
    """Build hourly tables with gaps and a feed that partially backfills them.

    The feed also contains a revision of hour 0, an hour past the last stored one, and invalid rows
    inside and outside a gap.
    """
    feed_values = [
        (0, "999"),
        (0, "?"),
        (2, "120"),
        (3, "130"),
        (4, "?"),
        (6, "160"),
        (500, "1"),
    ]
    folder = write_inputs(
        tmp_path_factory.mktemp("inputs"),
        grid_regions=[region_row()],
        demand_hourly=[demand_row(offset, 100) for offset in (0, 5, 7, 200)],
        fuelmix_hourly=[fuel_row(offset, "SUN", 10) for offset in (3, 5, 6, 7)],
        demand_feed=[
            feed_row(row_id, period(offset), value, stamp=LATE)
            for row_id, (offset, value) in enumerate(feed_values)
        ],
        fuel_feed=[
            feed_row(1, period(4), kind="NG"),
            feed_row(2, period(4), kind="BAT"),
            feed_row(3, period(4), region="north"),
        ],
    )
    return Inputs(spark, folder)


def assert_repaired(store: Store) -> None:
    assert [
        mwh
        for _, mwh in collect_sorted_tuples(
            store.demand.read(), "period_utc", "demand_mwh"
        )
    ][:5] == [100, 120, 130, 100, 160]
    ramps = collect_sorted_tuples(store.metrics.read(), "period_utc", "ramp_mwh_per_h")
    assert ramps == [(hour(3), None), (hour(5), None), (hour(6), 60), (hour(7), -60)]
    assert [
        period(4) in raw
        for (raw,) in collect_sorted_tuples(store.quarantine.read(), "raw")
    ] == [True]
    windows = collect_sorted_tuples(store.refetch_windows.read())
    assert (
        windows
        == collect_sorted_tuples(
            coverage_gaps(store.demand.read(), store.fuelmix.read())
        )
        and len(windows) == 3
    )


def test_repair_backfills_only_missing_hours_and_is_idempotent(spark, inputs, tmp_path):
    store = Store(spark, str(tmp_path), inputs.folder)
    derive(store, Run("before"))
    ingest_rows(
        store,
        inputs.feed(),
        inputs.regions,
        [LoadWindow(period(0), period(0))],
        Run("a load that stopped"),
    )
    assert [
        (row[0], *row[2:])
        for row in collect_sorted_tuples(
            repair_gaps(store, inputs.feed(), Run("first"))
        )
    ] == [
        ("demand", hour(1), hour(1), 1, "refetch", 0, 0, hour(1), "narrowed"),
        ("demand", hour(2), hour(3), 2, "filled", 2, 1, hour(1), "narrowed"),
        ("demand", hour(4), hour(4), 1, "refetch", 0, 0, hour(1), "narrowed"),
        ("demand", hour(6), hour(6), 1, "filled", 1, 1, hour(6), "closed"),
        ("demand", hour(8), hour(199), 192, "refetch", 0, 0, hour(8), "unchanged"),
        ("fuelmix", hour(4), hour(4), 1, "filled", 2, 0, hour(4), "closed"),
    ]
    assert (
        collect_sorted_tuples(repair_gaps(store, inputs.feed()), "gap_outcome")
        == [("unchanged",)] * 3
    )
    assert_repaired(store)
    first_run_df = store.ledger.read().filter("run_id = 'first'")
    assert collect_sorted_tuples(first_run_df, "stage", "rows_upserted") == [
        ("derive", 4),
        ("transform_demand", 3),
        ("transform_fuelmix", 2),
    ]


@pytest.mark.parametrize(
    ("table", "step"), [("quarantine", "append"), ("metrics", "stage")]
)
def test_retrying_interrupted_repair_produces_same_tables(
    spark, inputs, tmp_path, table, step
):
    failing_store, store = (
        Store(spark, str(tmp_path), inputs.folder) for _ in range(2)
    )
    setattr(getattr(failing_store, table), step, Mock(side_effect=InterruptedError))
    with pytest.raises(InterruptedError):
        repair_gaps(failing_store, inputs.feed())
    repair_gaps(store, inputs.feed())
    assert_repaired(store)
    assert store.bronze.pending_landings() == []
