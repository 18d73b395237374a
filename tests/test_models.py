import math
from collections import defaultdict
from datetime import date, timedelta

import numpy as np
import pytest
from pyspark.sql import functions as F

from tests.builders import (
    demand_row,
    fuel_row,
    hour,
    read_input,
    region_row,
    collect_sorted_tuples,
    write_inputs,
)
from tests.comparison import run_sql
from wattbook.functions.clock import timestamp_literal
from wattbook.models.forecasts import demand_backtest, share_backtest
from wattbook.models.regression import fit_linear
from wattbook.operators.metrics import hourly_balance
from wattbook.operators.spans import get_data_span
from wattbook.queries import analysis
from wattbook.queries.shared_sql import LISTED_REGIONS, METRICS
from wattbook.schemas import DEMAND_HOURLY, GRID_REGIONS
from wattbook.sources.inputs import Inputs

DAY = timedelta(days=1)


def query_time_series(input_dir: str, sql: str) -> dict:
    return {
        (region, period): value
        for region, period, value in map(
            dict.values, run_sql(input_dir, sql).to_pylist()
        )
    }


def get_last_week_start(input_dir: str):
    return max(
        row["period_utc"] for row in read_input(input_dir, DEMAND_HOURLY)
    ) - timedelta(hours=167)


def evaluate_demand_forecast(spark, input_dir: str) -> tuple[float, float]:
    """Check forecast coverage and return the median relative errors of the model and the previous-day baseline."""
    valid_demand = query_time_series(
        input_dir,
        f"SELECT region, period_utc, demand_mwh FROM demand_hourly "
        f"WHERE region IN {LISTED_REGIONS} AND demand_mwh BETWEEN 1 AND 1000000",
    )
    holdout_start = get_last_week_start(input_dir)
    rows = collect_sorted_tuples(analysis.demand_forecast(spark, input_dir))
    assert [row[:4] for row in rows] == sorted(
        (region, period_utc, mwh, valid_demand[region, period_utc - DAY])
        for (region, period_utc), mwh in valid_demand.items()
        if period_utc >= holdout_start and (region, period_utc - DAY) in valid_demand
    )
    actual, naive, predicted = np.array([row[2:] for row in rows]).T
    assert np.isfinite(predicted).all() and (predicted > 0).all()
    return np.median(abs(predicted - actual) / actual), np.median(
        abs(naive - actual) / actual
    )


def evaluate_share_forecast(spark, input_dir: str) -> tuple[float, float]:
    """Check forecast coverage and return the mean absolute errors of the model and the regional-mean baseline."""
    valid_shares = query_time_series(
        input_dir,
        f"SELECT region, period_utc, renewable_share FROM {METRICS} "
        f"WHERE region IN {LISTED_REGIONS} AND renewable_share IS NOT NULL",
    )
    holdout_start = get_last_week_start(input_dir)
    history = defaultdict(list)
    for (region, period_utc), share in valid_shares.items():
        if period_utc < holdout_start:
            history[region].append(share)
    rows = collect_sorted_tuples(analysis.renewable_share_forecast(spark, input_dir))
    assert [row[:3] for row in rows] == sorted(
        (region, period_utc, share)
        for (region, period_utc), share in valid_shares.items()
        if period_utc >= holdout_start
        and region in history
        and (region, period_utc - DAY) in valid_shares
    )
    actual, baseline, predicted = np.array([row[2:] for row in rows]).T
    np.testing.assert_allclose(
        baseline, [np.mean(history[row[0]]) for row in rows], rtol=1e-12
    )
    assert ((predicted >= 0) & (predicted <= 1)).all()
    return abs(predicted - actual).mean(), abs(baseline - actual).mean()


def test_regression_fits_linear_target_with_duplicate_and_all_zero_features(spark):
    features_df = spark.range(500).selectExpr(
        "sin(id) AS a", "sin(id) AS same_as_a", "id / 100 AS b", "0D AS never"
    )
    label = 2 * F.col("a") - 3 * F.col("b") + 7
    predicted = fit_linear(features_df, features_df.columns, label)
    assert features_df.agg(F.max(F.abs(predicted - label))).first()[0] < 1e-3


@pytest.mark.parametrize("tables", ["tiny", "small"])
def test_forecasts_beat_baselines_on_holdout_week(spark, request, tables):
    model_error, previous_day_error = evaluate_demand_forecast(
        spark, request.getfixturevalue(tables)
    )
    assert model_error <= 0.9 * previous_day_error
    model_error, regional_mean_error = evaluate_share_forecast(
        spark, request.getfixturevalue(tables)
    )
    assert model_error <= 0.6 * regional_mean_error


def test_forecasts_cover_expected_rows_on_noisy_data_with_gaps(spark, odd):
    assert all(
        map(
            math.isfinite,
            [
                *evaluate_demand_forecast(spark, odd),
                *evaluate_share_forecast(spark, odd),
            ],
        )
    )


def test_forecasts_do_not_leak_data_from_the_last_24_hours(spark, tiny):
    inputs = Inputs(spark, tiny)
    data_span = get_data_span(inputs.demand)
    holdout_start = data_span.last_days(7).start
    is_after_cutoff = F.col("period_utc") > timestamp_literal(holdout_start - DAY)
    is_holdout_start = F.col("period_utc") == timestamp_literal(holdout_start)

    def scale_after_cutoff(df, column, factor):
        return df.withColumn(
            column,
            F.when(is_after_cutoff, F.col(column) * factor).otherwise(F.col(column)),
        )

    def collect_predictions(demand_df, balance_df) -> list[float]:
        demand_predictions = collect_sorted_tuples(
            demand_backtest(demand_df, inputs.regions, data_span).filter(
                is_holdout_start
            ),
            "region",
            "predicted_mwh",
        )
        share_predictions = collect_sorted_tuples(
            share_backtest(balance_df, data_span).filter(is_holdout_start),
            "region",
            "predicted_share",
        )
        assert demand_predictions and share_predictions
        return [predicted for _, predicted in demand_predictions + share_predictions]

    balance_df = hourly_balance(inputs.demand, inputs.fuelmix)
    perturbed_predictions = collect_predictions(
        scale_after_cutoff(inputs.demand, "demand_mwh", 1.25),
        scale_after_cutoff(balance_df, "renewable_share", 0.5),
    )
    assert perturbed_predictions == pytest.approx(
        collect_predictions(inputs.demand, balance_df), rel=1e-9
    )


@pytest.mark.parametrize(
    "days", [0, 2, 12], ids=["no data", "nothing to train on", "constant"]
)
def test_models_handle_insufficient_or_constant_training_data(spark, tmp_path, days):
    offsets = range(days * 24)
    input_dir = write_inputs(
        tmp_path,
        grid_regions=[region_row()],
        demand_hourly=[demand_row(offset, 50) for offset in offsets],
        fuelmix_hourly=[fuel_row(offset, "SUN", 5) for offset in offsets],
    )
    assert set(
        collect_sorted_tuples(
            analysis.demand_forecast(spark, input_dir), "predicted_mwh"
        )
    ) == ({(50.0,)} if days else set())
    shares = set(
        collect_sorted_tuples(
            analysis.renewable_share_forecast(spark, input_dir), "predicted_share"
        )
    )
    assert shares == ({(1.0,)} if days > 7 else set())
    assert (
        collect_sorted_tuples(
            analysis.load_shape_clusters(spark, input_dir), "cluster_id", "distance"
        )
        == [(0, 0.0)] * days
    )
    assert analysis.share_trend(spark, input_dir).count() == 0


def test_outlook_predicts_lower_weekend_demand(spark, tmp_path):
    def demand_at(offset: int) -> int:
        return (1000 + offset % 24 * 10) * (8 if hour(offset).weekday() >= 5 else 10)

    hours_through_friday = 43 * 24
    rows = [
        demand_row(offset, demand_at(offset)) for offset in range(hours_through_friday)
    ]
    input_dir = write_inputs(tmp_path, grid_regions=[region_row()], demand_hourly=rows)
    outlook = collect_sorted_tuples(analysis.demand_outlook(spark, input_dir))
    saturday_offsets = range(hours_through_friday, hours_through_friday + 24)
    assert [row[1:3] for row in outlook] == [
        (hour(offset), demand_at(offset - 24)) for offset in saturday_offsets
    ]
    assert [row[3] for row in outlook] == pytest.approx(
        [demand_at(offset) for offset in saturday_offsets], rel=0.01
    )


@pytest.mark.parametrize("tables", ["tiny", "small"])
def test_clusters_fit_load_shapes_of_valid_days(spark, request, tables):
    input_dir = request.getfixturevalue(tables)
    utc_offsets = {
        row["region"]: row["utc_offset_hours"]
        for row in read_input(input_dir, GRID_REGIONS)
    }
    curves = defaultdict(lambda: np.zeros(24))
    for row in read_input(input_dir, DEMAND_HOURLY):
        if row["region"] in utc_offsets:
            local_time = row["period_utc"] + timedelta(hours=utc_offsets[row["region"]])
            curves[row["region"], local_time.date()][local_time.hour] = row[
                "demand_mwh"
            ]
    valid_days = sorted(
        day
        for day, curve in curves.items()
        if curve.min() > 0 and curve.max() <= 3 * curve.min()
    )
    shapes = np.array([curves[day] / curves[day].mean() for day in valid_days])

    rows = collect_sorted_tuples(analysis.load_shape_clusters(spark, input_dir))
    assert [row[:2] for row in rows] == valid_days
    cluster_ids = np.array([row[2] for row in rows])
    distances = np.array([row[3] for row in rows])
    assert set(cluster_ids) == {0, 1, 2, 3}
    centroid_distances = np.array(
        [
            np.linalg.norm(shapes - shapes[cluster_ids == k].mean(axis=0), axis=1)
            for k in range(4)
        ]
    )
    np.testing.assert_allclose(
        distances,
        centroid_distances[cluster_ids, np.arange(len(valid_days))],
        atol=1e-12,
    )
    assert (centroid_distances.argmin(axis=0) == cluster_ids).mean() >= 0.99
    assert (distances**2).sum() <= 0.5 * ((shapes - shapes.mean(axis=0)) ** 2).sum()


@pytest.mark.parametrize("bumps", [(1, 2, 900_000), (1, 900_000), ()])
def test_each_distinct_shape_gets_its_own_cluster_despite_skewed_distances(
    spark, tmp_path, bumps
):
    curves = [
        [scale * (1_000_000 + hour_of_day) for hour_of_day in range(24)]
        for scale in range(1, 38)
    ]
    curves += [
        [
            1_000_000 + hour_of_day + spike * (hour_of_day == 18)
            for hour_of_day in range(24)
        ]
        for spike in bumps
    ]
    demand_rows = [
        demand_row(24 * day + hour_of_day, mwh)
        for day, curve in enumerate(curves)
        for hour_of_day, mwh in enumerate(curve)
    ]
    input_dir = write_inputs(
        tmp_path, grid_regions=[region_row()], demand_hourly=demand_rows
    )
    clustered_df = analysis.load_shape_clusters(spark, input_dir)
    assert collect_sorted_tuples(
        clustered_df.groupBy("cluster_id").count(), "count"
    ) == [(1,)] * len(bumps) + [(37,)]


def test_forecast_learns_large_changes_when_outlier_filter_is_disabled(spark, tmp_path):
    demand_rows = [
        demand_row(offset, 300 if offset // 24 % 2 else 100)
        for offset in range(24 * 40)
    ]
    input_dir = write_inputs(
        tmp_path, grid_regions=[region_row()], demand_hourly=demand_rows
    )
    for actual, predicted in collect_sorted_tuples(
        analysis.demand_forecast(spark, input_dir, math.inf),
        "actual_mwh",
        "predicted_mwh",
    ):
        assert predicted == pytest.approx(actual, rel=0.3)
    assert all(
        naive == predicted
        for *_, naive, predicted in collect_sorted_tuples(
            analysis.demand_forecast(spark, input_dir)
        )
    )


def test_share_trend_equals_a_direct_least_squares_fit(spark, small):
    sql = f"""SELECT region, CAST(period_utc AS DATE), avg(renewable_share) * 100 FROM {METRICS}
                    WHERE renewable_share IS NOT NULL GROUP BY ALL"""
    shares_by_region = defaultdict(dict)
    for (region, day), pct in query_time_series(small, sql).items():
        shares_by_region[region][day] = pct
    rows = collect_sorted_tuples(analysis.share_trend(spark, small))
    full_year_regions = sorted(
        region
        for region, days in shares_by_region.items()
        if len({day.month for day in days}) == 12
    )
    assert rows and [row[0] for row in rows] == full_year_regions
    for region, day_count, *fitted_params in rows:
        t = np.array(
            [(day - date(2024, 1, 1)).days / 365 for day in shares_by_region[region]]
        )
        design_matrix = np.column_stack(
            [np.ones_like(t), t, np.cos(math.tau * t), np.sin(math.tau * t)]
        )
        intercept, slope, cos_coef, sin_coef = np.linalg.lstsq(
            design_matrix, np.array(list(shares_by_region[region].values()))
        )[0]
        assert day_count == len(t) and fitted_params == pytest.approx(
            [intercept, slope, math.hypot(cos_coef, sin_coef)], abs=1e-9
        )


def test_share_trend_is_zero_for_constant_share_and_requires_twelve_months(
    spark, tmp_path
):
    days_by_region = {"NORTH": range(0, 360, 10), "SOUTH": range(0, 330, 10)}
    input_dir = write_inputs(
        tmp_path,
        demand_hourly=[
            demand_row(24 * day, 9, region)
            for region in days_by_region
            for day in days_by_region[region]
        ],
        fuelmix_hourly=[
            fuel_row(24 * day, fuel, mwh, region)
            for region in days_by_region
            for day in days_by_region[region]
            for fuel, mwh in (("SUN", 1), ("NG", 2), ("BAT", -7))
        ],
    )
    assert collect_sorted_tuples(analysis.share_trend(spark, input_dir)) == [
        ("NORTH", 36, pytest.approx(33.33), 0.0, 0.0)
    ]
