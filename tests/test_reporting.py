import csv
import json
import math
from datetime import date
from decimal import ROUND_HALF_UP, Decimal
from fractions import Fraction
from pathlib import Path

import pytest
from pyspark.sql import functions as F

from tests import awkward
from tests.builders import (
    demand_row,
    make_df,
    fuel_row,
    hour,
    collect_dicts,
    region_row,
    collect_sorted_tuples,
    write_inputs,
)
from tests.comparison import assert_matches_sql, run_sql
from wattbook.functions.figures import (
    unpack_argmax_hour,
    unpack_argmin_hour,
    pack_argmax_key,
    pack_argmin_key,
    unpack_value,
    overflow_safe_sum,
)
from wattbook.operators.series import daily_demand, trend_matrix
from wattbook.operators.spans import Span, get_data_span
from wattbook.plans.analyst import QueryRefused, run_query
from wattbook.plans.report import get_latest_report_path, publish_report
from wattbook.queries import analysis, jobs, quality_sql, reporting, reporting_sql
from wattbook.schemas import DEMAND_HOURLY
from wattbook.sources.inputs import Inputs
from wattbook.sources.store import Store


def test_argmax_and_argmin_are_exact_and_break_ties_by_earliest_hour(spark):
    pre_epoch_offset = -600_000
    mwh_by_offset = {
        5: 2**63 - 1,
        pre_epoch_offset: 2**63 - 1,
        7: -(2**63),
        9: -(2**63),
        3: 0,
    }
    df = make_df(
        spark,
        DEMAND_HOURLY,
        [demand_row(offset, mwh) for offset, mwh in mwh_by_offset.items()],
    )
    max_key = F.max(pack_argmax_key("demand_mwh"))
    min_key = F.min(pack_argmin_key("demand_mwh"))
    actual = collect_sorted_tuples(
        df.agg(
            unpack_value(max_key),
            unpack_argmax_hour(max_key),
            unpack_value(min_key),
            unpack_argmin_hour(min_key),
        )
    )
    assert actual == [(2**63 - 1, hour(pre_epoch_offset), -(2**63), hour(7))]


def test_percent_change_uses_rounded_means_and_is_null_for_zero_baseline(
    spark, tmp_path
):
    demand = [demand_row(-offset, mwh) for offset, mwh in enumerate([1, 1, 1, 2])]
    demand += [demand_row(-168, 1), demand_row(-365 * 24, 0)]
    input_dir = write_inputs(
        tmp_path, grid_regions=[region_row()], demand_hourly=demand
    )
    weekly_findings = reporting.preset_findings(spark, input_dir).filter(
        "preset = '7d'"
    )
    columns = (
        "avg_demand_mwh",
        "demand_vs_prev_pct",
        "demand_vs_yoy_pct",
        "avg_share_pct",
    )
    assert collect_sorted_tuples(weekly_findings, *columns) == [(1.2, 20.0, None, None)]


def test_queries_accept_custom_date_range_regions_and_day(spark, tmp_path):
    input_dir = write_inputs(
        tmp_path,
        grid_regions=[region_row(region) for region in ("NORTH", "SOUTH", "WEST")],
        demand_hourly=[
            demand_row(-1, 10),
            demand_row(0, 30),
            demand_row(23, 10),
            demand_row(24, 99),
        ],
        fuelmix_hourly=[fuel_row(-1, "SUN", 1), fuel_row(0, "SUN", 1)],
    )
    day = date(2024, 11, 1)
    findings = reporting.custom_findings(
        spark, input_dir, Span.of_days(day, day), ["NORTH", "WEST"]
    )
    assert collect_sorted_tuples(
        findings, "region", "avg_demand_mwh", "demand_vs_prev_pct", "max_ramp_mwh"
    ) == [
        ("NORTH", 20.0, 100.0, 20),
        ("WEST", None, None, None),
    ]
    curve = collect_sorted_tuples(
        reporting.duck_day(spark, input_dir, Span.of_days(day, day))
    )
    assert curve == [("NORTH", 0, day, 30, 29), ("NORTH", 23, day, 10, None)]
    matrix = trend_matrix(
        reporting.trend_buckets(spark, input_dir).filter("preset = '7d'"),
        ["NORTH", "WEST"],
    )
    assert [row[2:] for row in collect_sorted_tuples(matrix)] == [
        (10.0, None),
        (20.0, None),
        (99.0, None),
    ]
    with pytest.raises(ValueError):
        Span.of_days(day, date(2024, 10, 1))


def test_trend_pivot_has_one_column_per_selected_region_without_limit(spark, tmp_path):
    regions = [f"R{i}" for i in range(70)]
    day = date(2024, 11, 1)
    input_dir = write_inputs(
        tmp_path,
        grid_regions=list(map(region_row, regions)),
        demand_hourly=[demand_row(0, 7, "R2")],
    )
    pivot_df = reporting.trend_pivot(
        spark, input_dir, regions[:60], Span.of_days(day, day)
    )
    assert collect_dicts(pivot_df) == [
        {
            "preset": "custom",
            "bucket_start": day,
            **dict.fromkeys(regions[:60]),
            "R2": 7.0,
        }
    ]


def test_anchor_prevents_future_dated_rows_from_shifting_windows(spark, tmp_path):
    demand = [demand_row(0, 7), demand_row(70_000, 9)]
    inputs = Inputs(
        spark,
        write_inputs(
            tmp_path / "inputs", grid_regions=[region_row()], demand_hourly=demand
        ),
    )
    assert set(
        collect_sorted_tuples(reporting.preset_findings(spark, inputs), "peak_mwh")
    ) == {(9,)}
    assert set(
        collect_sorted_tuples(
            reporting.preset_findings(spark, inputs.until(hour(1))), "peak_mwh"
        )
    ) == {(7,)}
    store = Store(spark, str(tmp_path / "store"), inputs.folder)
    published = publish_report(
        store, inputs.regions, str(tmp_path / "report"), anchor=hour(1)
    )
    assert set(collect_sorted_tuples(published["findings"], "peak_mwh")) == {(7,)}


@pytest.mark.parametrize(
    "query",
    [
        reporting.daily_series,
        reporting.top_month,
        reporting.preset_findings,
        reporting.custom_findings,
        reporting.hourly_profile,
        reporting.trend_buckets,
        analysis.seasonal_profile,
        jobs.adhoc_sql,
        lambda spark, input_dir: daily_demand(Inputs(spark, input_dir).demand),
    ],
    ids=lambda query: query.__name__,
)
def test_means_are_exact_when_sums_overflow_int64(spark, tmp_path, query):
    int64_max = 2**63 - 1
    demand = [
        demand_row(offset, mwh)
        for offset, mwh in {
            0: int64_max,
            1: 2**62 + 1,
            24: 2**62 + 1,
            25: int64_max,
        }.items()
    ]
    fuels = [
        fuel_row(offset, fuel, int64_max) for offset in (0, 1) for fuel in ("NG", "COL")
    ]
    input_dir = write_inputs(
        tmp_path,
        grid_regions=[region_row()],
        demand_hourly=demand,
        fuelmix_hourly=fuels,
    )
    assert set(collect_sorted_tuples(query(spark, input_dir), "avg_demand_mwh")) - {
        (0,)
    } == {(3 * 2**61,)}


def test_overflow_safe_sum_is_exact_for_mixed_signs(spark):
    values = [2**63 - 1] * 5 + [-(2**63)] * 2 + [-1, 2**32, -(2**32) - 7, None]
    total = (
        spark.createDataFrame([(value,) for value in values], "mwh long")
        .agg(overflow_safe_sum("mwh"))
        .first()[0]
    )
    assert total == sum(values[:-1])


def test_custom_span_matches_equivalent_preset(spark, odd):
    inputs = Inputs(spark, odd)
    half_year = get_data_span(inputs.demand).last_days(182)
    reference_sql = f"SELECT * REPLACE ('custom' AS preset) FROM ({reporting_sql.TREND_BUCKETS}) WHERE preset = '6m'"
    assert_matches_sql(
        reporting.trend_buckets(spark, inputs, half_year), odd, reference_sql
    )


def test_region_filter_does_not_shift_windows(spark, odd):
    filtered_inputs = Inputs(spark, odd).only(["OLD", "north", "nowhere"])
    reference_sql = (
        f"SELECT * FROM ({reporting_sql.PRESET_FINDINGS}) WHERE region = 'OLD'"
    )
    assert_matches_sql(
        reporting.preset_findings(spark, filtered_inputs), odd, reference_sql
    )


def test_latest_series_includes_metrics_much_older_than_latest_demand(spark, tmp_path):
    input_dir = write_inputs(
        tmp_path,
        grid_regions=[region_row()],
        demand_hourly=[demand_row(offset, 9) for offset in (-9000, -5000, -1, 0)],
        fuelmix_hourly=[fuel_row(offset, "SUN", 2) for offset in (-9000, -5000, -1)],
    )
    assert collect_sorted_tuples(
        reporting.latest_series(spark, input_dir, hours=2), "period_utc"
    ) == [(hour(-5000),), (hour(-1),)]


@pytest.mark.parametrize("tables", ["small", "odd"])
def test_findings_text_matches_reference_findings(spark, request, tables):
    input_dir = request.getfixturevalue(tables)
    rows = collect_dicts(reporting.findings_text(spark, input_dir))
    rows_by_key = {(row["preset"], row["region"], row["topic"]): row for row in rows}
    reference_sql = f"SELECT * FROM ({reporting_sql.PRESET_FINDINGS}) JOIN grid_regions USING (region)"
    topics = {
        "usage": ("avg_demand_mwh", 1000, "demand_vs_{}_pct", None),
        "share": ("avg_share_pct", 1, "share_vs_{}_pts", None),
        "peak": ("peak_mwh", 1000, "", "peak_hour"),
        "duck": ("belly_mwh", 1000, "", "belly_hour"),
    }
    for finding in run_sql(input_dir, reference_sql).to_pylist():
        for topic, (
            metric_col,
            divisor,
            change_col_template,
            hour_col,
        ) in topics.items():
            if finding[metric_col] is None:
                continue
            row = rows_by_key.pop((finding["preset"], finding["region"], topic))
            assert row["amount"] == finding[metric_col] / divisor
            display_amount = abs(Decimal(repr(row["amount"]))).quantize(
                Decimal("0.1"), ROUND_HALF_UP
            )
            expected_phrases = [finding["place_name"], str(display_amount)] + (
                [f"{finding[hour_col]:%Y-%m-%d at %H}:00"] if hour_col else []
            )
            for baseline in ("prev", "yoy"):
                change = finding.get(change_col_template.format(baseline))
                direction = None if change is None else "up" if change >= 0 else "down"
                assert row[f"{baseline}_direction"] == direction
                expected_phrases += (
                    [f"{direction} {abs(change):.1f}"] if direction else []
                )
            million_homes = math.floor(
                Fraction(finding["peak_mwh"], 1300) + Fraction(1, 2)
            )
            assert row["million_homes"] == (million_homes if topic == "peak" else None)
            assert (
                all(phrase in row["sentence"] for phrase in expected_phrases)
                and "null" not in row["sentence"]
            ), row["sentence"]
    assert not rows_by_key


def test_publish_report_writes_sorted_marts_and_replaces_previous_version(
    spark, odd, store, tmp_path
):
    report_dir = str(tmp_path / "report")
    regions = Inputs(spark, odd).regions
    empty_report = publish_report(store, regions, report_dir)
    assert [
        empty_report[mart].count()
        for mart in ("findings", "daily", "hourly", "profile")
    ] == [0] * 4

    published = publish_report(
        Store(spark, str(tmp_path / "full"), odd), regions, report_dir
    )
    sql_by_mart = {
        "findings": reporting_sql.PRESET_FINDINGS,
        "daily": reporting_sql.DAILY_SERIES,
        "hourly": reporting_sql.HOURLY_RECENT,
        "profile": reporting_sql.HOURLY_PROFILE,
        "coverage": quality_sql.COVERAGE,
        "quality": quality_sql.QUALITY_SUMMARY,
        "runs": f"SELECT * EXCLUDE (in_report) FROM ({quality_sql.RECENT_RUNS}) WHERE in_report",
    }
    for mart_name, reference_sql in sql_by_mart.items():
        assert_matches_sql(published[mart_name], odd, reference_sql)

    window_end = hour(awkward.LATEST_HOUR_OFFSET + 1)
    assert collect_sorted_tuples(
        published["windows"].filter(
            "preset IN ('7d', 'all') AND window_role = 'current'"
        )
    ) == [
        ("7d", "current", hour(awkward.LATEST_HOUR_OFFSET - 167), window_end),
        ("all", "current", None, window_end),
    ]

    latest_report_path = Path(
        get_latest_report_path(spark, report_dir).removeprefix("file:")
    )
    records = [
        json.loads(line)
        for file in (latest_report_path / "daily").glob("*.json")
        for line in file.read_text().splitlines()
    ]
    assert any(record["avg_share_pct"] is None for record in records)
    for region in {record["region"] for record in records}:
        days = [record["day_utc"] for record in records if record["region"] == region]
        assert days == sorted(days)


def test_exports_write_standard_csv_and_do_not_overwrite(spark, tmp_path):
    region = ' a"b, '
    input_dir = write_inputs(
        tmp_path / "inputs",
        grid_regions=[region_row(region)],
        demand_hourly=[
            demand_row(0, -5, region, flags="one,two"),
            demand_row(1, 7, region, flags=None),
        ],
    )

    def read_csv(path: Path) -> list[list[str]]:
        (file,) = path.glob("*.csv")
        return list(csv.reader(file.read_text().splitlines()))

    reporting.export_slice_csv(spark, input_dir, str(tmp_path / "slice"))
    assert read_csv(tmp_path / "slice" / "demand") == [
        ["region", "period_utc", "demand_mwh", "quality_flags"],
        [region, "2024-11-01T00:00:00+00:00", "-5", "one,two"],
        [region, "2024-11-01T01:00:00+00:00", "7", ""],
    ]
    reporting.export_daily_csv(spark, input_dir, str(tmp_path / "daily"))
    expected_daily = [
        ["region", "day", "avg_demand_mwh", "avg_renewable_share_pct"],
        [region, "2024-11-01", "1", ""],
    ]
    assert read_csv(tmp_path / "daily") == expected_daily
    with pytest.raises(Exception, match="already exists"):
        reporting.export_hourly_csv(spark, input_dir, str(tmp_path / "daily"))
    assert read_csv(tmp_path / "daily") == expected_daily


def test_run_query_exposes_five_tables_and_enforces_row_limit(spark, tiny, tmp_path):
    store = Store(spark, str(tmp_path), tiny)
    for table in (
        "demand_hourly",
        "fuelmix_hourly",
        "metrics_hourly",
        "quarantine",
        "run_ledger",
    ):
        assert run_query(store, f"select count(*) from {table};").first()[0] > 0
    top_demand_df = run_query(
        store,
        "-- highest first\nSELECT demand_mwh FROM demand_hourly ORDER BY 1 DESC -- all of them",
    )
    assert top_demand_df.collect() == store.demand.read().select("demand_mwh").orderBy(
        F.desc("demand_mwh")
    ).take(200)
    literal_df = run_query(
        store, "WITH t AS (SELECT 'drop {it}; now' AS text) SELECT * FROM t"
    )
    assert literal_df.first()[0] == "drop {it}; now"
    for suffix in ("; -- done", "; -- a; b", " /* ; */ ;; /* ; */"):
        assert (
            run_query(store, f"SELECT 1 -- one; and\n + length(';'){suffix}").first()[0]
            == 2
        )
    assert spark.sql("SHOW VIEWS").count() == 0


@pytest.mark.parametrize(
    "text",
    [
        "",
        "DROP TABLE demand_hourly",
        "SET spark.sql.ansi.enabled = false",
        "SELECT 1; SELECT 2",
        "SELECT missing FROM demand_hourly",
        "SELECT FROM WHERE (",
        "SELECT 1 AS a) UNION ALL (SELECT 2",
        "WITH t AS (SELECT 1 AS a) INSERT OVERWRITE DIRECTORY 'TARGET' USING parquet SELECT * FROM t",
    ],
)
def test_run_query_requires_single_valid_select(store, tmp_path, text):
    with pytest.raises(QueryRefused):
        run_query(store, text.replace("TARGET", str(tmp_path / "written")))
    assert list(tmp_path.iterdir()) == []
