"""Column groups and the declared schema of every input table.

All timestamps are in local time with no time zone. A *slot* is a 30-minute interval identified by its start time.
"""

DEPARTMENTS = (
    "internal",
    "ortho",
    "pediatric",
    "ent",
    "neurosurgery",
    "derma",
    "eye",
    "dental",
    "psychiatry",
)
DEPARTMENT_COLUMNS = tuple(f"bk_{department}" for department in DEPARTMENTS)
BOOKING_COLUMNS = (*DEPARTMENT_COLUMNS, "bk_total")

WEATHER_MEASURES = ("temp_c", "rainfall_mm", "wind_speed", "humidity", "snowfall_cm")
AIR_MEASURES = ("pm10", "pm25")
AIR_GRADES = ("pm10_grade", "pm25_grade")

HORIZONS = ("vshort", "short", "mid")

_DEPARTMENTS_DDL = ", ".join(f"{column} INT" for column in DEPARTMENT_COLUMNS)
_WEATHER_DDL = "temp_c DOUBLE, rainfall_mm DOUBLE, wind_speed DOUBLE, humidity INT, snowfall_cm DOUBLE"
_AIR_DDL = "pm10 DOUBLE, pm25 DOUBLE, pm10_grade INT, pm25_grade INT"
_OUTLOOK_DDL = (
    "outlook_id BIGINT, station_id BIGINT, forecast_type STRING, issued_at TIMESTAMP_NTZ, received_at TIMESTAMP_NTZ, "
    "target_from TIMESTAMP_NTZ, target_until TIMESTAMP_NTZ"
)

INPUT_SCHEMAS = {
    "sites": (
        "site_id BIGINT, site_name STRING, district STRING, weather_station_id BIGINT, air_station_id BIGINT, "
        "first_day DATE, last_day DATE"
    ),
    "landed_files": "file_path STRING, landed_at TIMESTAMP_NTZ, file_bytes BINARY",
    "weather_readings": (
        f"reading_id BIGINT, station_id BIGINT, ts TIMESTAMP_NTZ, {_WEATHER_DDL}, received_at TIMESTAMP_NTZ"
    ),
    "air_readings": (
        "reading_id BIGINT, station_id BIGINT, station_name STRING, time_code STRING, pm10 DOUBLE, pm25 DOUBLE, "
        "received_at TIMESTAMP_NTZ"
    ),
    "holiday_payloads": (
        "fetch_id BIGINT, asked_month DATE, fetched_at TIMESTAMP_NTZ, http_status INT, response_text STRING"
    ),
    "booking_slots": f"record_id BIGINT, site_id BIGINT, ts TIMESTAMP_NTZ, {_DEPARTMENTS_DDL}, bk_total INT",
    "booking_rules": (
        "site_id BIGINT, rule_no INT, kind STRING, factor DOUBLE, first_weekday INT, last_weekday INT, "
        "first_time STRING, last_time STRING, first_month INT, last_month INT, first_days_off INT, last_days_off INT, "
        "department STRING"
    ),
    "slot_history": (
        f"site_id BIGINT, ts TIMESTAMP_NTZ, is_holiday INT, holiday_name STRING, {_DEPARTMENTS_DDL}, bk_total INT, "
        f"{_WEATHER_DDL}, {_AIR_DDL}, parked INT"
    ),
    "booking_events": (
        "event_id BIGINT, booking_id BIGINT, site_id BIGINT, department STRING, slot_ts TIMESTAMP_NTZ, "
        "event_type STRING, event_at TIMESTAMP_NTZ, remark STRING"
    ),
    "forecast_requests": (
        "request_id BIGINT, site_id BIGINT, received_at TIMESTAMP_NTZ, forecast_type STRING, target_datetime STRING, "
        f"month_no INT, weekday_no INT, hour_no INT, minute_no INT, is_holiday INT, {_WEATHER_DDL}, {_AIR_DDL}, {_DEPARTMENTS_DDL}"
    ),
    "stored_forecasts": (
        "forecast_id BIGINT, site_id BIGINT, target_ts TIMESTAMP_NTZ, forecast_type STRING, issued_at TIMESTAMP_NTZ, "
        "predicted DOUBLE"
    ),
    "what_if_scenarios": (
        "scenario_id BIGINT, site_id BIGINT, scenario_label STRING, month_no INT, weekday_no INT, is_holiday INT, "
        "temp_c DOUBLE, rainfall_mm DOUBLE, wind_speed DOUBLE, humidity INT, pm10 DOUBLE, pm25 DOUBLE, patients INT"
    ),
    "outlook_stations": "site_id BIGINT, weather_station_id BIGINT, air_station_id BIGINT",
    "weather_outlooks": (
        f"{_OUTLOOK_DDL}, temp_c DOUBLE, min_temp_c DOUBLE, max_temp_c DOUBLE, rainfall_mm DOUBLE, wind_speed DOUBLE, "
        "humidity INT, snowfall_cm DOUBLE"
    ),
    "air_outlooks": f"{_OUTLOOK_DDL}, {_AIR_DDL}",
    "events": "event_id BIGINT, ts TIMESTAMP_NTZ, user_id BIGINT, event_type STRING, value DOUBLE, props STRING",
}
