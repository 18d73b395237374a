"""Query tests with hand-calculated expected results, covering ties, nulls and boundary conditions."""

import json
from datetime import date

import pytest

from tests.builders import (
    EARLY,
    LATE,
    MIDDLE,
    demand_row,
    document,
    api_record,
    fuel_row,
    hour,
    period,
    region_row,
    collect_sorted_tuples,
    feed_row,
    write_inputs,
)
from wattbook.queries import analysis, conversion, quality, reporting

OCTOBER, LAST_NOVEMBER = -24, -366 * 24


@pytest.fixture
def answer(spark, tmp_path):
    return lambda query, **tables: collect_sorted_tuples(
        query(spark, write_inputs(tmp_path, **tables))
    )


def test_storage_cycles_group_by_local_day_and_break_ties_by_earliest_hour(answer):
    battery_mwh = {4: 9, 5: -3, 6: -7, 7: -7, 8: 0, 20: 6, 21: 6}
    rows = [
        *(fuel_row(offset, "BAT", mwh) for offset, mwh in battery_mwh.items()),
        fuel_row(6, "SUN", -50),
    ]
    rows.append(fuel_row(6, "BAT", 1, "UNLISTED"))
    assert answer(
        analysis.storage_cycles,
        fuelmix_hourly=rows,
        grid_regions=[region_row(offset=-5)],
    ) == [
        ("NORTH", "BAT", date(2024, 10, 31), 1, 0, 9, None, 23),
        ("NORTH", "BAT", date(2024, 11, 1), 6, 17, 12, 1, 15),
    ]


def test_gap_recovery_counts_distinct_valid_hours_within_gap(answer):
    stored = [demand_row(offset, 1) for offset in (0, 3, 200)]
    backlog = [
        feed_row(n, period(offset))
        for n, offset in enumerate((0, 1, 2, 2, 3, 4, 199, 200))
    ]
    backlog += [feed_row(20, period(5), "?"), feed_row(21, period(6), region="WEST")]
    assert answer(
        quality.gap_recovery,
        demand_hourly=stored,
        demand_feed=backlog,
        fuel_feed=[feed_row(0, period(7))],
    ) == [
        ("demand", "NORTH", hour(1), hour(2), 2, 2, True),
        ("demand", "NORTH", hour(4), hour(199), 196, 2, False),
    ]


def test_quarantine_spike_requires_ten_rows_and_over_three_times_seven_day_baseline(
    answer,
):
    def make_ledger_row(
        run_id: str,
        day: int,
        received: int,
        rejected: int,
        stage: str = "transform_demand",
    ) -> tuple:
        return run_id, stage, hour(24 * day), "abc", received, 0, rejected, 0, 0, 1.0

    ledger = [
        make_ledger_row("eight days before", -8, 100, 100),
        make_ledger_row("seven days before", -7, 128, 8),
        make_ledger_row("exactly three times", 0, 64, 12),
        make_ledger_row("too few", 0, 9, 9),
        make_ledger_row("nothing received", 0, 0, 50),
        make_ledger_row("no baseline", 0, 20, 20, "transform_fuelmix"),
        make_ledger_row("spike", 0, 40, 10),
    ]
    expected = ("spike", "transform_demand", hour(0), "abc", 10, 0.25, 0.0625)
    assert answer(quality.quarantine_spikes, run_ledger=ledger) == [expected]


def test_top_month_ranks_by_rounded_mean_and_breaks_ties_by_earliest_month(answer):
    rows = [
        demand_row(-2, 10),
        demand_row(-1, 11),
        *(demand_row(n, mwh) for n, mwh in enumerate((11, 11, 12))),
    ]
    rows += [demand_row(0, -2, "WEST"), demand_row(1, -3, "WEST")]
    assert answer(reporting.top_month, demand_hourly=rows) == [
        ("NORTH", "2024-10", 11, 2),
        ("WEST", "2024-11", -3, 2),
    ]


def test_monthly_renewable_share_is_unweighted_mean_compared_year_over_year(answer):
    generation = {
        LAST_NOVEMBER: (1, 9),
        OCTOBER: (0, 0),
        0: (1, 7),
        1: (500, 500),
        2: (-4, 0),
    }
    fuelmix = [
        fuel_row(offset, fuel, mwh)
        for offset, values in generation.items()
        for fuel, mwh in zip(("WND", "NG"), values)
    ]
    demand = [demand_row(offset, 5) for offset in (*generation, 24 * 31)]
    assert answer(
        reporting.month_share, demand_hourly=demand, fuelmix_hourly=fuelmix
    ) == [
        ("NORTH", "2023-11", 1, 10.0, None),
        ("NORTH", "2024-10", 0, None, None),
        ("NORTH", "2024-11", 2, 31.3, 21.3),
    ]


def test_fuel_mix_clips_negatives_and_uses_zero_prior_year_share_for_new_fuel(answer):
    rows = [fuel_row(LAST_NOVEMBER, "NG", 8), fuel_row(OCTOBER, "BAT", -2)]
    rows += [fuel_row(0, "NG", 6), fuel_row(0, "SUN", -1), fuel_row(1, "SUN", 2)]
    assert answer(analysis.fuel_mix_monthly, fuelmix_hourly=rows) == [
        ("NORTH", "2023-11", "NG", 8, 0, 100.0, None),
        ("NORTH", "2024-10", "BAT", 0, 2, None, None),
        ("NORTH", "2024-11", "NG", 6, 0, 75.0, -25.0),
        ("NORTH", "2024-11", "SUN", 2, 1, 25.0, 25.0),
    ]


def test_fuel_coverage_counts_missing_hours_only_when_region_has_data(answer):
    offsets_by_fuel = {"NG": (0, 1, 100, 300), "SUN": (1, 300), "BAT": (100,)}
    rows = [
        fuel_row(offset, fuel, 0)
        for fuel, offsets in offsets_by_fuel.items()
        for offset in offsets
    ]
    assert answer(analysis.fuel_vocabulary, fuelmix_hourly=rows) == [
        ("NORTH", "BAT", hour(100), hour(100), 1, 0, True),
        ("NORTH", "NG", hour(0), hour(300), 4, 0, False),
        ("NORTH", "SUN", hour(1), hour(300), 2, 1, True),
    ]


def test_duck_curve_requires_all_local_hours_from_10_to_21(answer):
    solar_by_local_hour = dict(
        zip(range(10, 22), (50, 120, 120, 90, 80, 70, 20, 10, 0, 0, 5, 5))
    )
    solar_by_offset = {
        24 * day + local_hour - 2: mwh
        for day in (0, 1)
        for local_hour, mwh in solar_by_local_hour.items()
        if (day, local_hour) != (1, 21)
    }
    tables = {
        "demand_hourly": [demand_row(offset, 100) for offset in solar_by_offset],
        "fuelmix_hourly": [
            fuel_row(offset, "SUN", mwh) for offset, mwh in solar_by_offset.items()
        ],
        "grid_regions": [region_row(offset=2)],
    }
    assert answer(analysis.duck_curve_depth, **tables) == [
        ("NORTH", date(2024, 11, 1), 11, -20, 18, 100, 120, 50)
    ]


def test_quarantine_reasons_count_field_once_per_row_and_rank_ties_equally(answer):
    errors = [
        ("a", "value: x; value: y"),
        ("b", "period: x: y; value: x"),
        ("b", "period: x"),
        ("b", "row: x"),
    ]
    rows = [(run_id, EARLY, str(n), error) for n, (run_id, error) in enumerate(errors)]
    assert answer(quality.quarantine_reasons, quarantine=rows) == [
        ("period", 2, 1, 0.5, 1),
        ("row", 1, 1, 0.25, 3),
        ("value", 2, 2, 0.5, 1),
    ]


def test_landing_audit_counts_each_record_in_exactly_one_category(answer):
    files = [
        (
            "demand_1.json",
            document(
                [api_record(0, "1"), api_record(0), api_record(1), 17, 17], MIDDLE
            ),
        ),
        ("demand_2.json", document([api_record(2), api_record(3, "0"), 18], MIDDLE)),
        ("demand_3.json", document([])),
        ("fuelmix_1.json", ""),
    ]
    stored = [
        demand_row(0, 100, stamp=MIDDLE),
        demand_row(1, 5, stamp=LATE),
        demand_row(3, 0, stamp=MIDDLE),
    ]
    quarantined = [("old", MIDDLE, "17", "row: x"), ("old", EARLY, "18", "row: x")]
    assert answer(
        quality.landing_audit,
        bronze_files=files,
        demand_hourly=stored,
        quarantine=quarantined,
    ) == [
        ("demand_1.json", "demand", "ok", 1, 2, 0, 2, 0, True),
        ("demand_2.json", "demand", "ok", 0, 0, 2, 0, 1, False),
        ("demand_3.json", "demand", "ok", 0, 0, 0, 0, 0, True),
        ("fuelmix_1.json", "fuelmix", "unreadable", 0, 0, 0, 0, 1, False),
    ]


def test_rejected_row_is_replaced_by_value_with_same_or_later_fetch_time(answer):
    cases = [
        (
            MIDDLE,
            api_record(0, None),
            ("replaced", "demand", "NORTH", hour(0), "D", 5, MIDDLE),
        ),
        (
            LATE,
            api_record(0, None, fueltype=""),
            ("stale", "demand", "NORTH", hour(0), "D", 5, MIDDLE),
        ),
        (
            EARLY,
            api_record(0, None, fueltype="SUN"),
            ("missing", "fuelmix", "NORTH", hour(0), "SUN", None, None),
        ),
        *(
            (EARLY, raw, ("no_key", *[None] * 6))
            for raw in (api_record(type="DF"), api_record(respondent=7), [api_record()])
        ),
    ]
    rejects = [
        (str(n), fetched_at, json.dumps(raw), "value: x")
        for n, (fetched_at, raw, _) in enumerate(cases)
    ]
    outcomes = answer(
        quality.quarantine_outcomes,
        quarantine=rejects,
        demand_hourly=[demand_row(0, 5, stamp=MIDDLE)],
    )
    assert [row[3:] for row in sorted(outcomes, key=lambda row: row[2])] == [
        expected for *_, expected in cases
    ]


def test_revision_impact_handles_added_hours_changed_ramps_and_totals_beyond_int64(
    answer,
):
    fuelmix = [
        fuel_row(0, "SUN", 10),
        fuel_row(0, "COL", 2**63 - 1),
        *(fuel_row(offset, "SUN", 10) for offset in (1, 2, 5)),
    ]
    feed = [
        feed_row(offset, period(offset), mwh, stamp=LATE)
        for offset, mwh in ((0, "120"), (2, "50"), (5, "100"))
    ]
    demand = [demand_row(offset, 100) for offset in (0, 1, 5)]
    assert answer(
        conversion.revision_impact,
        demand_hourly=demand,
        fuelmix_hourly=fuelmix,
        demand_feed=feed,
    ) == [
        ("NORTH", hour(0), 0.0, 110, None, "changed", 0.0, 90, None),
        ("NORTH", hour(1), 1.0, 90, -20, "changed", 1.0, 90, 0),
        ("NORTH", hour(2), 1.0, 40, -50, "added", None, None, None),
    ]


def test_trace_to_bronze_finds_source_record_for_stored_fetch_time(answer):
    files = [
        (
            "demand_a.json.gz",
            document([api_record(0, "7"), api_record(0, "8"), api_record(0, "?")]),
        ),
        ("demand_b.json", document([api_record(0, "9"), api_record(1, "2")])),
        ("demand_c.json", document([api_record(2, "3")], LATE)),
    ]
    stored = [demand_row(0, 8), demand_row(1, 1), demand_row(2, 3)]
    assert answer(
        conversion.trace_to_bronze, bronze_files=files, demand_hourly=stored
    ) == [
        ("demand", "NORTH", hour(0), "D", "demand_a.json.gz", 1, 8, 8, True),
        ("demand", "NORTH", hour(1), "D", "demand_b.json", 1, 1, 2, False),
    ]


def test_labels_and_freshness_keep_listed_regions_without_data(answer):
    tables = {
        "grid_regions": [region_row(), region_row("EMPTY")],
        "demand_hourly": [
            demand_row(0, 1, stamp=LATE),
            demand_row(1, 1),
            demand_row(49, 1, "north"),
        ],
        "fuelmix_hourly": [
            fuel_row(0, "SUN", 1),
            fuel_row(0, "NG", 1),
            fuel_row(-1, "NG", 1),
        ],
    }
    assert answer(quality.region_labels, **tables) == [
        ("EMPTY", True, "Empty Vale", None, 0, 0, 0),
        ("NORTH", True, "North Vale", None, 2, 2, 1),
        ("north", False, None, None, 1, 0, 0),
    ]
    assert answer(quality.region_freshness, **tables) == [
        ("EMPTY", "demand", None, None, None, True),
        ("EMPTY", "fuelmix", None, None, None, True),
        ("NORTH", "demand", hour(1), LATE, 48, False),
        ("NORTH", "fuelmix", hour(0), EARLY, 49, True),
    ]


def test_generation_totals_clip_each_fuel_before_summing(answer):
    rows = [
        fuel_row(0, *reading)
        for reading in {"SUN": -2, "WND": 5, "BAT": -4, "sun": 3}.items()
    ] + [fuel_row(1, "NG", 0)]
    assert answer(analysis.generation_totals, fuelmix_hourly=rows) == [
        ("NORTH", hour(0), 4, 8, 5, 6),
        ("NORTH", hour(1), 1, 0, 0, 0),
    ]


def test_window_stats_split_at_boundary_and_break_ties_by_earliest_hour(answer):
    demand = [
        demand_row(offset, mwh)
        for offset, mwh in {-8760: 7, -168: 10, -167: 30, -1: 5, 0: 30}.items()
    ]
    fuelmix = [
        fuel_row(-168, "NG", 0),
        fuel_row(-167, "SUN", 1),
        fuel_row(-167, "NG", 2),
        fuel_row(0, "WND", 1),
    ]
    tables = {
        "demand_hourly": demand,
        "fuelmix_hourly": fuelmix,
        "grid_regions": [region_row()],
    }
    assert [
        row[1:]
        for row in answer(reporting.preset_window_stats, **tables)
        if row[0] == "7d"
    ] == [
        ("current", "NORTH", 3, 21.7, 66.66, hour(-167), 30, hour(-167), 29, 19),
        ("previous", "NORTH", 1, 10.0, None, hour(-168), 10, hour(-168), 10, None),
        ("year_ago", "NORTH", 1, 7.0, None, hour(-8760), 7, None, None, None),
    ]


def test_profile_pivot_leaves_missing_hours_null_and_excludes_rows_outside_lookback(
    answer,
):
    demand = [
        demand_row(offset, mwh)
        for offset, mwh in {-2160: 999, -2159: 7, -24: 1, 0: 2}.items()
    ]
    assert answer(
        reporting.profile_pivot,
        demand_hourly=demand,
        grid_regions=[region_row(), region_row("EMPTY")],
    ) == [("NORTH", 1.5, 7.0, *[None] * 22)]


def test_peak_hour_distribution_counts_only_complete_local_days(answer):
    peaks = {7: 5, 9: 5, 24 + 7: 8, 48 + 20: 3, 72 + 5: 99}
    demand = [demand_row(offset, peaks.get(offset, 1)) for offset in range(2, 97)]
    assert answer(
        analysis.peak_hour_distribution,
        demand_hourly=demand,
        grid_regions=[region_row(offset=-2)],
    ) == [
        ("NORTH", 5, 2, 2 / 3, 6.5),
        ("NORTH", 18, 1, 1 / 3, 3.0),
    ]


def test_quality_summary_does_not_split_combined_flags(answer):
    demand = [
        demand_row(offset, 1, flags=flags)
        for offset, flags in enumerate([None, "", "a", "a,b"])
    ]
    assert answer(
        quality.quality_summary,
        demand_hourly=demand,
        fuelmix_hourly=[fuel_row(0, "NG", 1, flags="a")],
    ) == [
        ("flag", "a", 2),
        ("flag", "a,b", 1),
        ("quarantine", "total", 0),
    ]


def test_ledger_reports_by_recency_day_and_commit(answer):
    ledger = [
        ("b", "transform_demand", hour(0), "v1", 30, 9, 3, 0, 0, 1.0),
        ("a", "transform_demand", hour(0), "v1", 10, 0, 1, 0, 0, 2.0),
        ("c", "transform_fuelmix", hour(-1), "v1", 0, 4, 0, 4, 0, 5.0),
        ("d", "Transform", hour(30), "unknown", 7, 0, 7, 0, 2, 0.5),
    ]
    assert [row[:4] for row in answer(quality.recent_runs, run_ledger=ledger)] == [
        ("a", "transform_demand", 2, True),
        ("b", "transform_demand", 3, True),
        ("c", "transform_fuelmix", 4, True),
        ("d", "Transform", 1, True),
    ]
    assert answer(quality.quarantine_per_day, run_ledger=ledger) == [
        (date(2024, 10, 31), 0),
        (date(2024, 11, 1), 4),
    ]
    assert answer(quality.ledger_by_commit, run_ledger=ledger) == [
        ("unknown", "Transform", 1, hour(30), 7, 7, 0, 2, 1.0, 0, 0.5),
        ("v1", "transform_demand", 2, hour(0), 40, 4, 0, 0, 0.1, 1, 1.5),
        ("v1", "transform_fuelmix", 1, hour(-1), 0, 0, 4, 0, None, 0, 5.0),
    ]
