"""Test jobs that score with saved models against row-by-row predictions on manually built feature vectors."""

from statistics import fmean

import pytest

from lotcast.plans.forecasts.refresh import forecast_refresh_upsert
from lotcast.plans.serving.what_if import what_if_day_forecast, what_if_slot_forecast
from lotcast.sources.table import Table
from tests.brute_force import group_by
from tests.helpers import (
    assert_rows_equal,
    run_sql_definition,
    deliver,
    read_input_rows,
    predict,
)


def test_refresh_does_not_clip_predictions(
    spark, awkward_dir, tmp_path, out_dir, model_dir
):
    base_forecast = read_input_rows(awkward_dir, "stored_forecasts")[0]
    site_predictions = [
        (1, -(2.0**31) - 1.5),
        (2, 2.0**62),
        (3, 5.0),
        (3, 1e300),
        (4, 2.0**63),
        (5, None),
    ]
    forecasts = [
        base_forecast | {"forecast_id": i, "site_id": site_id, "predicted": prediction}
        for i, (site_id, prediction) in enumerate(site_predictions)
    ]
    data_dir = deliver(
        tmp_path / "data", stored_forecasts=forecasts, forecast_requests=[]
    )
    merged_df = forecast_refresh_upsert(spark, data_dir, out_dir, model_dir).select(
        "site_id", "predicted_cars"
    )
    assert_rows_equal(merged_df, [(1, -(2**31) - 1), (2, 2**62), (3, None), (4, None)])


def test_what_if_slot_forecast_matches_reference(
    spark, awkward_dir, tmp_path, model_dir, models
):
    scenarios = {
        row["scenario_id"]: row
        for row in read_input_rows(awkward_dir, "what_if_scenarios")
    }
    weekday_scenarios = [
        row | {"weekday_no": 0, "is_holiday": 0} for row in scenarios.values()
    ]
    expected = []
    for slot in run_sql_definition(
        "what_if_day_grid", deliver(tmp_path, what_if_scenarios=weekday_scenarios)
    ):
        features = scenarios[slot["scenario_id"]] | {
            "hour_no": slot["hour_no"],
            "bk_total": slot["bk_total"],
        }
        predicted_cars = int(predict(models["vshort"], features))
        expected.append(
            (
                slot["scenario_id"],
                slot["hour_no"],
                slot["minute_no"],
                slot["bk_total"],
                predicted_cars,
                predicted_cars >= 200,
            )
        )
    assert_rows_equal(what_if_slot_forecast(spark, awkward_dir, model_dir), expected)


def test_what_if_day_forecast_matches_reference(spark, awkward_dir, model_dir, models):
    slots_by_scenario = group_by(
        run_sql_definition("what_if_day_grid", awkward_dir),
        lambda slot: slot["scenario_id"],
    )
    expected = []
    for scenario in read_input_rows(awkward_dir, "what_if_scenarios"):
        slots = slots_by_scenario[scenario["scenario_id"]]
        predicted_cars = int(
            fmean(predict(models["mid"], scenario | slot) for slot in slots)
        )
        expected.append(
            (
                scenario["scenario_id"],
                len(slots),
                predicted_cars,
                predicted_cars >= 150,
                scenario["rainfall_mm"] > 0,
            )
        )
    assert_rows_equal(what_if_day_forecast(spark, awkward_dir, model_dir), expected)
