"""Test sketches, outlier detection and skewed key handling against exact brute-force results."""

import random
from collections import defaultdict
from fractions import Fraction

import numpy as np
import pytest
from pyspark.sql import functions as F

from tests.builders import (
    demand_row,
    feed,
    make_df,
    hour,
    period,
    read_input,
    collect_sorted_tuples,
    feed_row,
    write_inputs,
)
from tests.comparison import assert_matches_sql, run_sql
from wattbook.operators.history import snapshot_as_of, revision_history
from wattbook.operators.lag import find_heavy_hitters, revision_lag
from wattbook.operators.outliers import screen_outliers
from wattbook.operators.sketches import (
    LOAD_PERCENTILES,
    RAMP_PERCENTILES,
    feed_coverage,
    load_duration,
)
from wattbook.queries import analysis, conversion, conversion_sql, quality
from wattbook.queries.shared_sql import METRICS
from wattbook.schemas import DEMAND_HOURLY, FUEL_FEED, FUELMIX
from wattbook.sources.inputs import Inputs


def group_by_key(pairs) -> dict:
    groups = defaultdict(list)
    for key, value in pairs:
        groups[key].append(value)
    return groups


def assert_percentiles(result_df, groups: dict, percentiles) -> None:
    rows = collect_sorted_tuples(result_df)
    assert [row[:2] for row in rows] == [
        (key, percentile) for key in sorted(groups) for percentile in percentiles
    ]
    for key, percentile, size, estimate in rows:
        values = np.array(groups[key])
        assert size == len(values) and estimate in values
        assert (values < estimate).sum() * 100 <= (percentile + 1) * size
        assert (values <= estimate).sum() * 100 >= (percentile - 1) * size
    assert all(
        estimates == sorted(estimates)
        for estimates in group_by_key((row[0], row[3]) for row in rows).values()
    )


def test_load_duration_rank_error_is_within_one_percent(spark, small):
    groups = group_by_key(
        (row["region"], row["demand_mwh"]) for row in read_input(small, DEMAND_HOURLY)
    )
    assert_percentiles(
        analysis.approx_load_duration(spark, small), groups, LOAD_PERCENTILES
    )


def test_load_duration_handles_small_groups_and_ties_across_partitions(spark):
    rng = random.Random(5)
    groups = {
        f"R{size}": [rng.randint(-size, size) for _ in range(size)]
        for size in (1, 2, 3, 4, 20, 99, 101, 3000)
    }
    rows = [
        demand_row(n, value, region)
        for region, values in groups.items()
        for n, value in enumerate(values)
    ]
    assert_percentiles(
        load_duration(make_df(spark, DEMAND_HOURLY, rows).repartition(13)),
        groups,
        LOAD_PERCENTILES,
    )


def test_ramp_percentile_rank_error_is_within_one_percent(spark, small):
    query = f"FROM {METRICS} JOIN grid_regions USING (region) WHERE ramp_mwh_per_h IS NOT NULL"
    rows = run_sql(small, query).to_pylist()
    groups = group_by_key(
        ((row["period_utc"].hour + row["utc_offset_hours"]) % 24, row["ramp_mwh_per_h"])
        for row in rows
    )
    assert_percentiles(
        analysis.approx_ramp_percentiles(spark, small), groups, RAMP_PERCENTILES
    )


def test_feed_coverage_is_close_to_exact_counts(spark, small):
    fields = (
        (row["respondent"], row["period"], row["fueltype"])
        for row in read_input(small, FUEL_FEED)
    )
    groups = group_by_key((row[0], row[1:]) for row in fields if None not in row)
    estimates = collect_sorted_tuples(conversion.approx_feed_coverage(spark, small))
    assert [row[:2] for row in estimates] == [
        (region, len(groups[region])) for region in sorted(groups)
    ]
    for region, _, *approx_counts in estimates:
        for estimate, exact in zip(
            approx_counts,
            (
                len({period_str for period_str, _ in groups[region]}),
                len(set(groups[region])),
            ),
        ):
            assert estimate >= 1 and abs(estimate - exact) <= max(2, 0.05 * exact)


def test_coverage_estimates_are_unaffected_by_duplicates_and_partitioning(spark):
    sizes = (9, 1500, 3100, 9000)
    rows = [
        feed_row(n, str(n // 2), kind=str(n % 2), region=f"R{size}")
        for size in sizes
        for n in range(size)
    ]
    rows += [
        feed_row(0, "ab", kind="", region=""),
        feed_row(1, "a", kind="b", region=""),
        feed_row(2, None, region="gone"),
    ]
    feed_df = feed(spark, FUELMIX, rows)
    columns = ("respondent", "distinct_periods", "distinct_keys")
    estimates = collect_sorted_tuples(feed_coverage(feed_df.coalesce(1)), *columns)
    assert estimates == collect_sorted_tuples(
        feed_coverage(feed_df.unionAll(feed_df).repartition(11)), *columns
    )
    assert estimates[0] == ("", 2, 2) and len(estimates) == 5


def reference_removed_rows(rows) -> list[tuple]:
    removed = []
    for remaining in group_by_key(
        ((row[0], row[1].hour), row[:3]) for row in rows
    ).values():
        for iteration in range(1, len(remaining) + 1):
            mean = Fraction(sum(row[2] for row in remaining), len(remaining))
            variance = sum((row[2] - mean) ** 2 for row in remaining) / len(remaining)
            outliers = [
                row for row in remaining if (row[2] - mean) ** 2 > 16 * variance
            ]
            if not outliers:
                break
            removed += [(*row, iteration) for row in outliers]
            remaining = [row for row in remaining if row not in outliers]
    return sorted(removed)


def test_outlier_screen_matches_brute_force(spark, small):
    expected = reference_removed_rows(
        [tuple(row.values()) for row in read_input(small, DEMAND_HOURLY)]
    )
    assert max(row[3] for row in expected) > 1
    assert (
        collect_sorted_tuples(quality.demand_outlier_screen(spark, small)) == expected
    )


def test_outlier_screen_is_exact_at_threshold_and_iterates_until_convergence(spark):
    groups = {
        "equal": [7] * 30,
        "exactly four deviations": [2**62] * 16 + [2**62 + 1],
        "just beyond": [2**62] * 17 + [2**62 + 1],
        "just beyond, within 32 bits": [2**31 - 2] * 17 + [2**31 - 1],
        "both ends": [0] * 60 + [-9, 9],
        "staircase": [0] * 30 + [8**power for power in range(21)],
        "alone": [5],
    }
    rows = [
        demand_row(24 * day, mwh, region)
        for region, values in groups.items()
        for day, mwh in enumerate(values)
    ]
    outliers = collect_sorted_tuples(
        screen_outliers(make_df(spark, DEMAND_HOURLY, rows))
    )
    assert outliers == reference_removed_rows(rows)
    assert {row[0] for row in outliers} == {
        "just beyond",
        "just beyond, within 32 bits",
        "both ends",
        "staircase",
    }
    assert ("staircase", hour(24 * 30), 1, 21) in outliers


def test_finds_heavy_hitters_from_sample(spark):
    skewed_key = F.when(F.col("id") % 3 == 0, -1).otherwise(F.col("id") % 5000)
    assert find_heavy_hitters(spark.range(300_000), skewed_key, min_rows=10_000) == [-1]


@pytest.mark.parametrize("crowded_rows", [1, 5])
def test_revision_lag_and_history_are_independent_of_skew_threshold(
    spark, odd, crowded_rows
):
    assert_matches_sql(
        revision_lag(Inputs(spark, odd).feed(), crowded_rows),
        odd,
        conversion_sql.REVISION_LAG,
    )
    assert_matches_sql(
        revision_history(Inputs(spark, odd).feed(), crowded_rows),
        odd,
        conversion_sql.REVISION_HISTORY,
    )


def test_revision_lag_and_history_handle_hot_key_with_thousands_of_versions(
    spark, tmp_path
):
    rng = random.Random(11)
    fetch_times = [
        f"{period(rng.randrange(72))}:0{rng.randrange(3)}:{rng.randrange(10, 30)}"
        for _ in range(5000)
    ]
    rows = [
        feed_row(n, value=str(rng.randrange(4)), stamp=fetched_at)
        for n, fetched_at in enumerate(fetch_times)
    ]
    folder = write_inputs(tmp_path, demand_feed=rows + rows[:500])
    assert_matches_sql(
        revision_lag(Inputs(spark, folder).feed(), 1000),
        folder,
        conversion_sql.REVISION_LAG,
    )
    assert_matches_sql(
        revision_history(Inputs(spark, folder).feed(), 1000),
        folder,
        conversion_sql.REVISION_HISTORY,
    )


def test_reverting_to_previous_value_creates_new_version(spark, tmp_path):
    fetches = [("a", "5"), ("b", "5.0"), ("c", "5"), ("c", "7"), ("d", "?"), ("e", "5")]
    rows = [
        feed_row(n, value=value, stamp=fetched_at)
        for n, (fetched_at, value) in enumerate(fetches)
    ]
    history_df = revision_history(
        Inputs(spark, write_inputs(tmp_path, demand_feed=rows * 2)).feed()
    )
    assert [row[4:] for row in collect_sorted_tuples(history_df)] == [
        (1, 5, "a", "c", 2),
        (2, 7, "c", "e", 1),
        (3, 5, "e", None, 1),
    ]
    assert [
        collect_sorted_tuples(snapshot_as_of(history_df, as_of), "mwh")
        for as_of in "0ce"
    ] == [[], [(7,)], [(5,)]]
