"""Property-based tests for invariants that must hold for any input."""

import re
from datetime import datetime, timezone

from hypothesis import given, settings
from hypothesis import strategies as st

from tests.builders import (
    EARLY,
    LATE,
    MIDDLE,
    demand_row,
    feed,
    make_df,
    fuel_row,
    hour,
    period,
    collect_sorted_tuples,
    feed_row,
)
from wattbook.operators.coverage import coverage_gaps
from wattbook.operators.metrics import derive_metrics
from wattbook.operators.revisions import convert_raw_rows, is_written, merge
from wattbook.operators.validation import parse_feed_readings
from wattbook.schemas import DEMAND, DEMAND_HOURLY, FUELMIX_HOURLY

# Each example runs a Spark job, so generate a few large examples.
fast_settings = settings(max_examples=5, deadline=None, derandomize=True, database=None)

number_like = st.text("0019_.+- \te", max_size=6)
hour_like = st.builds(
    "{:04d}-{:02d}-{:02d}T{:02d}".format,
    st.sampled_from([0, 1, 1900, 2023, 2024]),
    st.sampled_from([0, 2, 4, 12, 13]),
    st.sampled_from([0, 1, 29, 30, 31, 32]),
    st.sampled_from([0, 23, 24]),
)
revisions = st.tuples(
    st.integers(0, 5),
    st.sampled_from(["-1", "1", "2", "?"]),
    st.sampled_from([EARLY, MIDDLE, LATE]),
)
offsets = st.integers(-60, 60)


def reference_parse_integer(text: str) -> int | None:
    try:
        return int(re.sub(r"(?<=\d)\.0+\Z", "", text.strip()))
    except ValueError:
        return None


def reference_parse_hour(text: str) -> datetime | None:
    try:
        return datetime.strptime(text, "%Y-%m-%dT%H").replace(tzinfo=timezone.utc)
    except ValueError:
        return None


@fast_settings
@given(st.lists(st.tuples(hour_like, number_like), min_size=100, max_size=150))
def test_parsing_matches_python_reference_and_invalid_rows_have_errors(
    spark, raw_fields
):
    readings = parse_feed_readings(
        feed(
            spark,
            DEMAND,
            [feed_row(n, ts, value) for n, (ts, value) in enumerate(raw_fields)],
        )
    )
    actual = collect_sorted_tuples(
        readings, "position", "period_utc", "mwh", "valid", "error"
    )
    assert [row[1:3] for row in actual] == [
        (reference_parse_hour(ts), reference_parse_integer(value))
        for ts, value in raw_fields
    ]
    for _, ts, mwh, valid, error in actual:
        assert valid == (None not in (ts, mwh)) == (error is None)


@fast_settings
@given(st.lists(revisions, min_size=30, max_size=40), st.integers(0, 30))
def test_incremental_merge_matches_full_load_and_is_idempotent(
    spark, records, split_index
):
    rows = [
        feed_row(n, period(offset), value, stamp=fetched_at)
        for n, (offset, value, fetched_at) in enumerate(records)
    ]
    first_batch, second_batch, full_batch = (
        convert_raw_rows(feed(spark, DEMAND, batch), DEMAND)
        for batch in (rows[:split_index], rows[split_index:], rows)
    )
    merged_rows = collect_sorted_tuples(
        merge(first_batch, second_batch, DEMAND), *DEMAND_HOURLY.columns
    )
    assert merged_rows == collect_sorted_tuples(full_batch)
    assert (
        merge(make_df(spark, DEMAND_HOURLY, merged_rows), full_batch, DEMAND)
        .filter(is_written())
        .isEmpty()
    )


@fast_settings
@given(
    st.dictionaries(offsets, st.integers(-(2**40), 2**40), min_size=50),
    st.dictionaries(
        st.tuples(offsets, st.sampled_from(["SUN", "NG"])),
        st.integers(-9, 99),
        min_size=80,
    ),
)
def test_net_load_and_ramp_match_python_reference(spark, demand, fuels):
    fuel_offsets = {offset for offset, _ in fuels}
    net_load = {
        offset: mwh - max(fuels.get((offset, "SUN"), 0), 0)
        for offset, mwh in demand.items()
        if offset in fuel_offsets
    }
    metrics = derive_metrics(
        make_df(spark, DEMAND_HOURLY, [demand_row(*row) for row in demand.items()]),
        make_df(
            spark, FUELMIX_HOURLY, [fuel_row(*key, mwh) for key, mwh in fuels.items()]
        ),
    )
    assert collect_sorted_tuples(
        metrics, "period_utc", "net_load_mwh", "ramp_mwh_per_h"
    ) == [
        (
            hour(offset),
            net_load[offset],
            net_load[offset] - net_load[offset - 1] if offset - 1 in net_load else None,
        )
        for offset in sorted(net_load)
    ]


@fast_settings
@given(st.sets(offsets | st.integers(-9000, 9000), min_size=40))
def test_coverage_gaps_match_missing_hours_between_stored_rows(spark, stored_offsets):
    demand = make_df(
        spark, DEMAND_HOURLY, [demand_row(offset, 1) for offset in stored_offsets]
    )
    gaps = coverage_gaps(demand, make_df(spark, FUELMIX_HOURLY, []))
    adjacent_offsets = zip(sorted(stored_offsets), sorted(stored_offsets)[1:])
    assert collect_sorted_tuples(gaps, "gap_start", "gap_end", "missing_hours") == [
        (hour(before + 1), hour(after - 1), after - before - 1)
        for before, after in adjacent_offsets
        if after - before > 1
    ]
