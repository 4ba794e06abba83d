"""Registry of all jobs by name, in pipeline order."""

from lotcast.plans.air.files import (
    air_file_audit,
    air_files_merge,
    air_header_drift,
    district_air_half_hourly,
)
from lotcast.plans.air.quality import (
    air_clock_parse,
    air_outage_runs,
    air_profile,
    site_air_station_match,
)
from lotcast.plans.air.series import (
    air_gap_fill,
    air_grade_days,
    air_half_hourly,
    event_series_grade_days,
)
from lotcast.plans.air.sync import air_files_sync
from lotcast.plans.bookings.changes import booking_state_merge, no_show_rates
from lotcast.plans.bookings.delivered import (
    booking_rolling_mean,
    booking_slots_validate,
    booking_smoothing_skew,
)
from lotcast.plans.bookings.expected import (
    booking_planning_factors,
    booking_vs_expected,
    expected_bookings,
)
from lotcast.plans.bookings.lead_coverage import booking_lead_coverage
from lotcast.plans.bookings.site_rules import site_rule_bookings
from lotcast.plans.bookings.snapshots import booking_snapshot
from lotcast.plans.calendar.holidays import holiday_fetch_coverage, holiday_table
from lotcast.plans.calendar.site_calendar import off_day_streaks, slot_calendar
from lotcast.plans.demand.estimate import (
    arriving_vehicles,
    emergency_visitor_vehicles,
    parked_estimate,
    parked_estimate_accuracy,
    patient_visits,
    staff_vehicles,
)
from lotcast.plans.demand.planning import parked_planning_estimate
from lotcast.plans.features.feature_table import (
    feature_join_coverage,
    feature_table_build,
)
from lotcast.plans.features.from_calendar import (
    expected_feature_table,
    landed_feature_table,
)
from lotcast.plans.features.series_store import (
    air_series_refresh,
    weather_series_refresh,
)
from lotcast.plans.features.store import feature_store_refresh
from lotcast.plans.features.views import (
    holiday_one_hot,
    mid_feature_view,
    ordered_split,
    slot_feature_views,
)
from lotcast.plans.forecasts.accuracy import forecast_accuracy, forecast_error_approx
from lotcast.plans.forecasts.backtest import forecast_backtest
from lotcast.plans.forecasts.charts import forecast_day_chart, forecast_slot_chart
from lotcast.plans.forecasts.lifetimes import (
    forecast_lifetimes,
    request_store_answers,
    site_forecasts_as_of,
)
from lotcast.plans.forecasts.refresh import (
    forecast_refresh_queue,
    forecast_refresh_upsert,
)
from lotcast.plans.history.quality import history_head_tail, history_null_check
from lotcast.plans.history.store import history_csv_handoff, history_yearly_store
from lotcast.plans.serving.backfill import saved_model_backfill
from lotcast.plans.serving.chosen_date import chosen_date_forecast, site_date_forecast
from lotcast.plans.serving.outlook import site_slot_outlooks
from lotcast.plans.serving.outlook_gaps import completed_slot_outlooks
from lotcast.plans.serving.requests import (
    request_lead_horizon,
    request_model_inputs,
    request_scoring,
    request_validation,
)
from lotcast.plans.serving.scheduled import gapless_forecast_run, scheduled_forecast_run
from lotcast.plans.serving.what_if import (
    what_if_day_forecast,
    what_if_day_grid,
    what_if_slot_forecast,
)
from lotcast.plans.training.depth_search import forest_depth_search
from lotcast.plans.training.full_run import raw_to_model_run
from lotcast.plans.training.holdout import (
    half_hour_holdout,
    holdout_forecast,
    site_models_holdout,
)
from lotcast.plans.training.horizons import (
    horizon_models_evaluate,
    horizon_models_train,
)
from lotcast.plans.training.importance import model_input_importance
from lotcast.plans.weather.files import (
    landed_weather_half_hourly,
    weather_file_audit,
    weather_files_merge,
)
from lotcast.plans.weather.late_rows import weather_late_rows_upsert
from lotcast.plans.weather.outlook_errors import weather_outlook_errors
from lotcast.plans.weather.quality import (
    weather_outliers,
    weather_period_coverage,
    weather_profile,
    weather_quartiles_approx,
)
from lotcast.plans.weather.series import (
    daily_weather,
    weather_gap_fill,
    weather_half_hourly,
)
from lotcast.plans.weather.sync import weather_files_sync
from lotcast.streaming.air_grades import air_current_grade_stream
from lotcast.streaming.invalidation import forecast_invalidation_stream
from lotcast.streaming.live_forecasts import live_forecast_store
from lotcast.streaming.open_bookings import open_bookings_stream
from lotcast.streaming.refill import withdrawn_forecasts_stream, withdrawn_slot_refill
from lotcast.streaming.request_answers import request_scoring_stream
from lotcast.streaming.schedule import scheduled_forecast_loop
from lotcast.streaming.weather_files import weather_files_stream

_JOBS = (
    air_files_merge,
    air_files_sync,
    district_air_half_hourly,
    air_file_audit,
    air_header_drift,
    air_half_hourly,
    air_gap_fill,
    air_grade_days,
    event_series_grade_days,
    air_clock_parse,
    air_profile,
    air_outage_runs,
    site_air_station_match,
    weather_files_merge,
    weather_files_sync,
    landed_weather_half_hourly,
    weather_file_audit,
    weather_half_hourly,
    weather_gap_fill,
    daily_weather,
    weather_late_rows_upsert,
    weather_profile,
    weather_quartiles_approx,
    weather_outliers,
    weather_period_coverage,
    weather_outlook_errors,
    holiday_table,
    holiday_fetch_coverage,
    slot_calendar,
    off_day_streaks,
    expected_bookings,
    site_rule_bookings,
    booking_planning_factors,
    booking_vs_expected,
    booking_slots_validate,
    booking_rolling_mean,
    booking_smoothing_skew,
    booking_state_merge,
    booking_snapshot,
    no_show_rates,
    booking_lead_coverage,
    patient_visits,
    arriving_vehicles,
    emergency_visitor_vehicles,
    staff_vehicles,
    parked_estimate,
    parked_estimate_accuracy,
    parked_planning_estimate,
    feature_table_build,
    weather_series_refresh,
    air_series_refresh,
    feature_store_refresh,
    feature_join_coverage,
    expected_feature_table,
    landed_feature_table,
    slot_feature_views,
    mid_feature_view,
    holiday_one_hot,
    ordered_split,
    history_null_check,
    history_head_tail,
    history_yearly_store,
    history_csv_handoff,
    horizon_models_train,
    horizon_models_evaluate,
    saved_model_backfill,
    holdout_forecast,
    half_hour_holdout,
    forest_depth_search,
    model_input_importance,
    site_models_holdout,
    raw_to_model_run,
    request_validation,
    request_model_inputs,
    request_lead_horizon,
    request_scoring,
    what_if_day_grid,
    what_if_slot_forecast,
    what_if_day_forecast,
    site_slot_outlooks,
    completed_slot_outlooks,
    scheduled_forecast_run,
    gapless_forecast_run,
    chosen_date_forecast,
    site_date_forecast,
    forecast_accuracy,
    forecast_error_approx,
    forecast_backtest,
    forecast_slot_chart,
    forecast_day_chart,
    forecast_refresh_queue,
    forecast_refresh_upsert,
    forecast_lifetimes,
    request_store_answers,
    site_forecasts_as_of,
    air_current_grade_stream,
    forecast_invalidation_stream,
    live_forecast_store,
    withdrawn_forecasts_stream,
    withdrawn_slot_refill,
    open_bookings_stream,
    request_scoring_stream,
    scheduled_forecast_loop,
    weather_files_stream,
)

JOBS = {job.__name__: job for job in _JOBS}
