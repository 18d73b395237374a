import math
from datetime import timedelta

import numpy as np
import pytest

from tests.builders import (
    LATE,
    demand_row,
    feed,
    make_df,
    hour,
    period,
    read_input,
    collect_dicts,
    region_row,
    collect_sorted_tuples,
    feed_row,
)
from tests.comparison import run_sql
from wattbook.plans.outlook import save_forecast, list_forecast_origins, score_forecast
from wattbook.queries.conversion_sql import CONVERT_DEMAND
from wattbook.queries.jobs import outlook_scorecard
from wattbook.schemas import DEMAND, DEMAND_HOURLY, GRID_REGIONS


def index_valid_demand(rows: list[dict]) -> dict:
    return {
        (row["region"], row["period_utc"]): row["demand_mwh"]
        for row in rows
        if 1 <= row["demand_mwh"] <= 10**6
    }


@pytest.mark.parametrize("scale", ["sf0.001", "sf0.01", "sf0.1"])
def test_scorecard_baseline_matches_reference_and_model_outperforms_it(
    spark, data_root, scale
):
    input_dir = str(data_root / scale)
    history = read_input(input_dir, DEMAND_HOURLY)
    regions = [row["region"] for row in read_input(input_dir, GRID_REGIONS)]
    origin = max(row["period_utc"] for row in history)
    actuals = index_valid_demand(run_sql(input_dir, CONVERT_DEMAND).to_pylist())
    naive_forecast = {
        (region, ts.hour): mwh
        for (region, ts), mwh in sorted(index_valid_demand(history).items())
    }
    horizon = [
        (region, origin + timedelta(hours=lead), lead)
        for region in regions
        for lead in range(1, 169)
    ]
    rows = collect_dicts(outlook_scorecard(spark, input_dir))
    assert sorted(
        (*list(row.values())[:4], row["actual_mwh"]) for row in rows
    ) == sorted(
        (region, ts, lead, naive_forecast[region, ts.hour], actuals.get((region, ts)))
        for region, ts, lead in horizon
        if (region, ts.hour) in naive_forecast
    )
    assert all(0 < row["predicted_mwh"] < math.inf for row in rows)
    model_error, baseline_error = np.median(
        [
            (row["error_pct"], row["naive_error_pct"])
            for row in rows
            if row["actual_mwh"]
        ],
        0,
    )
    assert model_error <= 0.8 * baseline_error


def test_saved_forecast_is_rescored_with_new_actuals_regardless_of_stored_demand(
    spark, store
):
    def seasonal_demand(offset: int) -> int:
        return 800 if hour(offset).weekday() >= 5 else 1000

    history = [
        demand_row(offset, 900_000 if offset == -48 else seasonal_demand(offset))
        for offset in range(-24 * 70, 1, 24)
    ]
    history += [
        demand_row(-5000, 7, "STOPPED"),
        demand_row(-5000 + 24, 0, "STOPPED"),
        demand_row(0, 5, "UNLISTED"),
    ]
    regions = make_df(spark, GRID_REGIONS, [region_row(), region_row("STOPPED")])
    store.demand.replace(make_df(spark, DEMAND_HOURLY, history))
    assert save_forecast(store, regions) == hour(0)
    unscored = collect_sorted_tuples(score_forecast(store, feed(spark, DEMAND, [])))
    assert [row[4] for row in unscored] == pytest.approx(
        [seasonal_demand(24 * day) for day in range(1, 8)] + [7] * 7, rel=0.02
    )

    store.demand.replace(make_df(spark, DEMAND_HOURLY, [demand_row(30, 1)]))
    save_forecast(store, regions)
    assert list_forecast_origins(store) == [hour(0), hour(30)]
    new_actuals = [
        feed_row(1, period(24), "1"),
        feed_row(2, period(24), "500", stamp=LATE),
        feed_row(3, period(48), "0"),
    ]
    scored = collect_sorted_tuples(
        score_forecast(store, feed(spark, DEMAND, new_actuals), hour(0))
    )
    assert scored[0] == (
        *unscored[0][:5],
        500,
        pytest.approx(unscored[0][4] / 5 - 100),
        100.0,
    )
    assert scored[1:] == unscored[1:]


def test_scorecard_handles_empty_and_edge_case_tables(spark, empty, odd):
    assert outlook_scorecard(spark, empty).count() == 0
    assert all(
        0 < mwh < math.inf
        for (mwh,) in collect_sorted_tuples(
            outlook_scorecard(spark, odd), "predicted_mwh"
        )
    )
