"""Edge-case tests for column expressions, with hand-computed expected values."""

from datetime import date

import pytest
from pyspark.sql.functions import expr, size

from lotcast.functions import air_quality, clock, csv_text, forecasts, periods
from lotcast.functions.booking_rules import (
    estimate_bookings,
    compute_weight_factors,
    allocate_scenario_bookings,
)
from lotcast.functions.opening_hours import BOOKABLE_HOURS, within_hours
from lotcast.functions.sql_text import factor, truncated_product_sql
from tests.helpers import parse_ts, make_df

BASELINE_CONDITIONS = {
    "temp_c": 15,
    "rainfall_mm": 0,
    "wind_speed": 1,
    "humidity": 50,
    "snowfall_cm": 0,
    "pm10": 20,
    "pm25": 10,
}
SLOT_SCHEMA = (
    "ts TIMESTAMP_NTZ, is_holiday INT, holiday_name STRING, temp_c DOUBLE, rainfall_mm DOUBLE, wind_speed DOUBLE, "
    "humidity INT, snowfall_cm DOUBLE, pm10 DOUBLE, pm25 DOUBLE, is_off INT, previous_streak INT, patients INT"
)
MONDAY, TUESDAY, FRIDAY, SATURDAY, SUNDAY = (
    f"2024-07-{day:02d}" for day in (1, 2, 5, 6, 7)
)


def assert_column_cases(spark, schema, column, cases):
    """Check ``column`` against ``cases``, a mapping of input values to expected results."""
    results = (
        make_df(spark, schema, [(value,) for value in cases]).select(column).collect()
    )
    assert dict(zip(cases, (row[0] for row in results), strict=True)) == cases


def slots(spark, *overrides):
    defaults = BASELINE_CONDITIONS | {
        "ts": f"{TUESDAY} 10:00",
        "is_holiday": 0,
        "is_off": 0,
        "previous_streak": 0,
    }
    rows = [defaults | override for override in overrides]
    return make_df(
        spark, SLOT_SCHEMA, [row | {"ts": parse_ts(row["ts"])} for row in rows]
    ).withColumns(clock.extract_time_fields())


def assert_slot_cases(spark, column, cases):
    overrides, expected = zip(*cases, strict=True)
    assert (
        tuple(row[0] for row in slots(spark, *overrides).select(column).collect())
        == expected
    )


def test_hour_code_parsing_and_status(spark):
    valid_codes = {
        "2019123101": "2019-12-31 01:00",
        "2019123124": "2020-01-01",
        "2024022924.0": "2024-03-01",
    }
    invalid_codes = {
        None: "missing",
        "": "missing",
        "2023022901": "bad_date",
        "0000010101": "bad_date",
    }
    invalid_codes |= dict.fromkeys(
        ["20191231", "2019123124\n", " 2019123124", "2019123124.00", "２０19123124"],
        "bad_format",
    )
    expected_timestamps = {
        code: parse_ts(ts) for code, ts in valid_codes.items()
    } | dict.fromkeys(invalid_codes)
    assert_column_cases(
        spark, "code STRING", clock.parse_hour_code("code"), expected_timestamps
    )
    assert_column_cases(
        spark,
        "code STRING",
        clock.get_hour_code_status("code"),
        dict.fromkeys(valid_codes, "ok") | invalid_codes,
    )


def test_parse_timestamp(spark):
    cases = {"2024-03-10 02:30": parse_ts("2024-03-10 02:30")}
    cases |= dict.fromkeys(
        [
            "2024-03-10 02:30:00",
            "2024-03-10T02:30",
            "2024-02-30 10:00",
            "2024-03-10 24:00",
            None,
        ]
    )
    assert_column_cases(spark, "text STRING", clock.parse_timestamp("text"), cases)


def test_period_boundaries(spark):
    cases = {
        "2014-12-31 23:59:59": 0,
        "2015-01-01": 1,
        "2019-12-31 23:59:59.999999": 1,
        "2020-01-01": 0,
    }
    cases |= {"2023-06-01": 2, "2025-10-31 23:30": 2, "2025-11-01": 0}
    assert_column_cases(
        spark,
        "ts TIMESTAMP_NTZ",
        periods.get_period_number(),
        {parse_ts(ts): period for ts, period in cases.items()} | {None: 0},
    )


def test_study_spans_2710_days_in_89_months(spark):
    date_range_df = make_df(
        spark, "first_day DATE, last_day DATE", [(date(1900, 1, 1), date(9999, 12, 31))]
    )
    sizes_df = date_range_df.select(
        size(periods.generate_study_days("first_day", "last_day")),
        size(periods.generate_study_months()),
    )
    assert tuple(sizes_df.first()) == (2710, 89)


def test_split_csv_line(spark):
    long_field = 'x,""' * 50_000
    cases = {
        "a,,b,": ["a", "", "b", ""],
        '"a,b","say ""hi""",""': ["a,b", 'say "hi"', ""],
        '5" disk,"open,end': ['5" disk', '"open', "end"],
        f'"{long_field}",z': [long_field.replace('""', '"'), "z"],
    }
    assert_column_cases(spark, "line STRING", csv_text.split_csv_line("line"), cases)


def test_parse_number(spark):
    cases = {"-0.5": -0.5, "1e2": 100.0, " 4 ": 4.0} | dict.fromkeys(
        ["", "-", "NaN", "inf", "1d", "0x1p3", "1e999"]
    )
    assert_column_cases(spark, "text STRING", csv_text.parse_number("text"), cases)
    assert_column_cases(
        spark,
        "text STRING",
        csv_text.parse_number("text", "INT"),
        {"55": 55, "55.5": None, "9999999999": None},
    )


def test_air_quality_grade_upper_bounds_are_inclusive(spark):
    cases = {30: 0, 30.01: 1, 80: 1, 80.01: 2, 150: 2, 150.01: 3, None: None}
    assert_column_cases(
        spark,
        "pm10 DOUBLE",
        air_quality.grade("pm10", air_quality.GRADE_BOUNDS["pm10"]),
        cases,
    )


def test_products_are_exact_before_truncation(spark):
    assert_column_cases(
        spark,
        "n INT",
        expr(truncated_product_sql("n", factor(0.29))),
        {100: 29, 99: 28, -100: -29, -99: -28},
    )


def test_opening_hours(spark):
    times = [
        f"{FRIDAY} 07:30",
        f"{FRIDAY} 08:00",
        f"{FRIDAY} 18:40",
        f"{FRIDAY} 19:00",
        f"{SATURDAY} 12:30",
    ]
    overrides = [
        {"ts": ts} for ts in (*times, f"{SATURDAY} 13:00", f"{SUNDAY} 03:00")
    ] + [{"is_holiday": 1}]
    assert_slot_cases(
        spark, within_hours(), zip(overrides, (0, 1, 1, 0, 1, 0, 1, 1), strict=True)
    )
    assert_slot_cases(
        spark,
        within_hours(BOOKABLE_HOURS),
        zip(overrides, (0, 0, 1, 0, 1, 0, 0, 0), strict=True),
    )


def test_booking_weights(spark):
    cases = [
        ({"ts": f"{TUESDAY} 11:00"}, 0.6, 48, 30),
        ({"ts": f"{TUESDAY} 19:00"}, 0, 0, 0),
        ({"ts": f"{MONDAY} 09:00", "previous_streak": 1}, 0.828, 66, 41),
        ({"ts": f"{FRIDAY} 13:00", "previous_streak": 9}, 0.3, 24, 15),
        ({"ts": f"{FRIDAY} 13:30"}, 0.2975, 23, 14),
        ({"ts": f"{SATURDAY} 11:00"}, 0.3, 24, 15),
        ({"ts": "2024-03-05 09:00"}, 0.6, 48, 39),
        ({"is_holiday": 1, "is_off": 1}, 0, 0, 0),
    ]
    factors = compute_weight_factors()
    result_df = (
        slots(spark, *(case[0] for case in cases))
        .withColumns(factors)
        .withColumns(estimate_bookings(list(factors)))
    )
    assert result_df.select(
        "final_weight", "bk_internal", "bk_pediatric"
    ).collect() == [case[1:] for case in cases]


def test_scenario_bookings_are_truncated_independently(spark):
    counts = (
        slots(spark, {"patients": 1_250})
        .select(*allocate_scenario_bookings().values())
        .first()
    )
    assert counts == (31, 18, 18, 15, 10, 10, 10, 6, 5, 125)


def test_horizon_by_lead_time(spark):
    cases = {
        None: "unknown",
        -1: "past",
        0: "vshort",
        21_600: "vshort",
        21_601: "short",
        259_200: "short",
    }
    cases |= {259_201: "mid", 864_000: "mid", 864_001: "too_far"}
    assert_column_cases(spark, "lead BIGINT", forecasts.select_horizon("lead"), cases)


def test_truncate_prediction(spark):
    assert_column_cases(
        spark,
        "p DOUBLE",
        forecasts.truncate_prediction("p"),
        {199.99: 199, -1.5: -1, 3e9: 3 * 10**9, 1e300: None},
    )


@pytest.mark.parametrize(
    ("values", "mean"),
    [([0.7, 0.1, 2.2], 1), ([-1.5, -2.0], -1), ([3e9], None), ([1e300, 1.0], None)],
)
def test_average_predictions(spark, values, mean):
    assert (
        make_df(spark, "p DOUBLE", [(value,) for value in values])
        .agg(forecasts.average_predictions("p"))
        .first()[0]
        == mean
    )
