import random

import pytest

from tests.builders import demand_row, make_df, fuel_row, hour, collect_sorted_tuples
from wattbook.operators.metrics import derive_metrics
from wattbook.operators.ordered import hourly_sums
from wattbook.schemas import DEMAND_HOURLY, FUELMIX_HOURLY


def collect_derived_metrics(spark, demand_rows, fuelmix_rows, **options):
    return collect_sorted_tuples(
        derive_metrics(
            make_df(spark, DEMAND_HOURLY, demand_rows),
            make_df(spark, FUELMIX_HOURLY, fuelmix_rows),
            **options,
        )
    )


@pytest.mark.parametrize(
    ("fuels", "share", "net_load"),
    [
        ({"SUN": 2000, "WND": 1000, "NG": 7000}, 0.3, 7000),
        ({"SUN": -60, "NG": 500}, 0.0, 10_000),
        ({"SUN": -60}, None, 10_000),
        ({"WND": 12_000, "BAT": -4000}, 1.0, -2000),
        ({"SUN": 13, "NG": 19}, 0.4062, 9987),
        ({"SUN": 1, "NG": 159}, 0.0062, 9999),
        ({"sun": 5, "NG": 5}, 0.0, 10_000),
    ],
    ids=[
        "plain",
        "night solar",
        "nothing generated",
        "charging",
        "tie",
        "scaled tie",
        "exact codes",
    ],
)
def test_share_and_net_load(spark, fuels, share, net_load):
    rows = collect_derived_metrics(
        spark,
        [demand_row(0, 10_000)],
        [fuel_row(0, fuel, mwh) for fuel, mwh in fuels.items()],
    )
    assert rows == [("NORTH", hour(0), share, net_load, None)]


def test_ramps_cross_midnight_but_not_gaps_or_regions(spark):
    demand_rows = [
        demand_row(offset, mwh)
        for offset, mwh in {-1: 100, 0: 125, 2: 150, 3: 160, 4: 170}.items()
    ]
    fuelmix_rows = [fuel_row(offset, "NG", 1) for offset in (-1, 0, 1, 2, 4)]
    rows = collect_derived_metrics(
        spark,
        [*demand_rows, demand_row(5, 1, "SOUTH")],
        [*fuelmix_rows, fuel_row(5, "NG", 1, "SOUTH")],
    )
    assert [(period_utc, ramp) for _, period_utc, _, _, ramp in rows] == [
        (hour(-1), None),
        (hour(0), 25),
        (hour(2), None),
        (hour(4), None),
        (hour(5), None),
    ]


def test_returns_no_metrics_when_either_input_is_empty(spark):
    assert (
        collect_derived_metrics(spark, [demand_row(0, 1)], [])
        == collect_derived_metrics(spark, [], [fuel_row(0, "NG", 1)])
        == []
    )


def test_renewable_fuels_are_configurable(spark):
    rows = collect_derived_metrics(
        spark,
        [demand_row(0, 10)],
        [fuel_row(0, "WAT", 3), fuel_row(0, "SUN", 1)],
        renewables=["WAT"],
    )
    assert rows == [("NORTH", hour(0), 0.75, 7, None)]


@pytest.mark.parametrize("block", [1, 2, 7, 1024])
def test_previous_hour_value_is_independent_of_block_size(spark, block):
    rng = random.Random(3)
    epoch_offset = int(-hour().timestamp() // 3600)
    demand_by_offset = {
        start + n: rng.randrange(99)
        for start in (0, epoch_offset)
        for n in rng.sample(range(-20, 20), 30)
    }
    demand_df = make_df(
        spark,
        DEMAND_HOURLY,
        [demand_row(offset, mwh) for offset, mwh in demand_by_offset.items()],
    )
    actual = collect_sorted_tuples(
        hourly_sums(demand_df, "demand_mwh", block=block),
        "period_utc",
        "previous_demand_mwh",
    )
    assert actual == [
        (hour(offset), demand_by_offset.get(offset - 1))
        for offset in sorted(demand_by_offset)
    ]
