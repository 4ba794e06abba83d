"""Small input tables covering the edge cases that the schemas allow. All data is synthetic."""

import json
import random
from datetime import date, datetime, timedelta

from lotcast.schemas import DEPARTMENT_COLUMNS, DEPARTMENTS, HORIZONS
from tests.helpers import DAY, HOUR, SLOT, parse_ts

BOM = "\N{BYTE ORDER MARK}"

# Dates around the study period boundaries, both daylight saving time transitions, and a leap day.
EDGE_CASE_DAYS = [
    parse_ts(day)
    for day in (
        "2014-12-31",
        "2016-02-28",
        "2019-12-30",
        "2023-05-31",
        "2024-03-09",
        "2024-11-02",
        "2025-10-30",
    )
]
HOLIDAY_NAMES = [
    "설날 앞날",
    "큰추석",
    ' Fête, "du" grenier ',
    "fête",
    "two\nlines",
    "a\r\nb",
    "back\\slash'",
    "🎈",
    "Ｚ",
    "#1",
]


def generate_edge_case_tables(seed: int = 7) -> dict[str, list]:
    rng = random.Random(seed)
    return {
        "sites": _make_sites(),
        "landed_files": _make_landed_files(),
        "holiday_payloads": _make_holiday_payloads(),
        "weather_readings": _add_duplicates(rng, _make_weather_readings(rng)),
        "air_readings": _add_duplicates(rng, _make_air_readings(rng)),
        "booking_slots": _add_duplicates(rng, _make_booking_slots(rng)),
        "slot_history": _add_duplicates(rng, _make_slot_history(rng)),
        "booking_events": _add_duplicates(rng, _make_booking_events(rng)),
        "forecast_requests": _add_duplicates(rng, _make_forecast_requests(rng)),
        "stored_forecasts": _make_stored_forecasts(rng),
        "what_if_scenarios": _make_what_if_scenarios(rng),
        "events": _add_duplicates(rng, _make_events(rng)),
        "outlook_stations": [
            (1, 1, 1),
            (2, 1, None),
            (3, 2, 2),
            (4, 3, 99),
            (5, None, 1),
            (42, 2, 2),
        ],
        "weather_outlooks": _add_duplicates(rng, _outlooks(rng)),
        "air_outlooks": _add_duplicates(rng, _outlooks(rng)),
    }


def _add_duplicates(rng, rows):
    """Duplicate a sample of rows, then add skew by repeating one row until it makes up a third of the table."""
    rows = rows + rng.sample(rows, len(rows) // 10)
    rows += [rng.choice(rows)] * (len(rows) // 2)
    rng.shuffle(rows)
    return rows


def _randomly_null(rng, value, null_rate=0.15):
    return None if rng.random() < null_rate else value


def _random_dense_timestamp(rng, step):
    return rng.choice(EDGE_CASE_DAYS) + step * rng.randrange(3 * DAY // step)


def _random_sparse_timestamp(rng, step):
    return parse_ts("2019-01-01") + step * rng.randrange(360 * DAY // step)


def _add_jitter(rng, ts):
    return ts + timedelta(
        seconds=rng.choice([0, 0, 0, 0, 600, 30, 1799, 0.5, 0.000001])
    )


def _random_weather_measures(rng):
    return {
        "temp_c": rng.choice(
            [-30, -5.1, -5, -0.1, 0, 0.1, 0.2, 0.3, 0.4, 24.9, 25, 32, 32.1, 45]
        ),
        "rainfall_mm": rng.choice([0, 0, 0, 0.1, 2, 2.1, 5, 5.1]),
        "wind_speed": rng.choice([0, 0.7, 10, 10.1, 50, 50.1]),
        "humidity": rng.choice([-1, 0, 50, 51, 79, 80, 100, 101]),
        "snowfall_cm": rng.choice([0, 0, 0, 0, 1, 1.1, 2, 2.1]),
    }


def _random_air_measures(rng):
    return {
        "pm10": rng.choice([3, 29.9, 30, 30.1, 80, 80.1, 150, 150.1]),
        "pm25": rng.choice([3, 14.9, 15, 15.1, 35, 35.1, 75, 75.1]),
    }


def _make_sites():
    return [
        (1, "across the break", "나루구", 1, 1, date(2019, 12, 20), date(2023, 6, 10)),
        (2, "shares stations", "나루", 1, 1, date(2024, 3, 8), date(2024, 3, 12)),
        (3, "starts early", "a.c(", 2, 2, date(2014, 12, 1), date(2015, 1, 6)),
        (4, "ends late", "", 3, 4, date(2025, 10, 25), date(2026, 2, 1)),
        (
            5,
            "ends before it starts",
            None,
            None,
            None,
            date(2016, 5, 2),
            date(2016, 5, 1),
        ),
        (6, "inside the break", "Naru-gu ", 99, 99, date(2021, 1, 1), date(2021, 2, 1)),
        (7, "one day", "나루구", 4, 3, date(2016, 2, 29), date(2016, 2, 29)),
    ]


def _make_weather_readings(rng):
    start_days = [
        (1, "2019-12-30"),
        (1, "2023-05-31"),
        (1, "2024-03-09"),
        (7, "2025-10-30"),
    ]
    keys = [
        (station, parse_ts(day) + HOUR * rng.randrange(72))
        for station, day in start_days
        for _ in range(75)
    ]
    keys += [
        (2, _add_jitter(rng, parse_ts("2014-12-31") + HOUR * rng.randrange(90)))
        for _ in range(80)
    ]
    keys += [(3, _random_sparse_timestamp(rng, HOUR)) for _ in range(25)]
    keys += [
        (4, parse_ts("2016-02-29 03:00")),
        (5, parse_ts("2016-02-29 03:10")),
        (1, None),
        (6, None),
    ]
    rows = []
    for reading_id, (station_id, ts) in enumerate(keys):
        values = {
            name: _randomly_null(rng, value, 0.3)
            for name, value in _random_weather_measures(rng).items()
        }
        if station_id == 3:
            values |= {
                "humidity": None,
                "wind_speed": rng.choice([None, None, 0.1, 9_999_999.8]),
            }
        received_at = (ts or EDGE_CASE_DAYS[0]) + rng.choice(
            [HOUR, HOUR, 48 * HOUR, 49 * HOUR]
        )
        rows.append(
            {
                "reading_id": reading_id,
                "station_id": station_id,
                "ts": ts,
                "received_at": received_at,
            }
            | values
        )
    return rows


def _make_air_readings(rng):
    def to_hour_code(ts):
        return f"{ts - HOUR:%Y%m%d}{(ts - HOUR).hour + 1:02d}{rng.choice(['', '.0'])}"

    keys = [
        (1, to_hour_code(parse_ts(day) + HOUR * rng.randrange(72)))
        for day in ("2019-12-30", "2023-05-31")
        for _ in range(60)
    ]
    keys += [(2, to_hour_code(_random_sparse_timestamp(rng, HOUR))) for _ in range(25)]
    keys += [
        (3, to_hour_code(parse_ts("1969-12-31") + HOUR * rng.randrange(48)))
        for _ in range(20)
    ]
    keys += [
        (4, edge_case)
        for edge_case in (
            "2024031000",
            "2024031002",
            "2024031025",
            "2024031099",
            "2021060101",
        )
    ]
    invalid_codes = (
        None,
        "",
        "2023022901",
        "2024130101",
        " 2024010101",
        "2024010101\n",
        "2024010101.00",
    )
    keys += [(5, code) for code in invalid_codes]
    station_names = {
        1: ["나루구", "새 나루구청", None],
        2: ["a.c(x)", "abc("],
        3: ["Naru-gu", "NARU-GU "],
        4: [" Naru-gu "],
        5: [""],
    }
    rows = []
    for reading_id, (station_id, time_code) in enumerate(keys):
        values = {
            name: rng.choice([value] * 6 + [None, -999, -99, -1])
            for name, value in _random_air_measures(rng).items()
        }
        pm25 = None if station_id == 2 else values["pm25"]
        name = rng.choice(station_names[station_id])
        rows.append(
            (
                reading_id,
                station_id,
                name,
                time_code,
                values["pm10"],
                pm25,
                EDGE_CASE_DAYS[-1],
            )
        )
    return rows


def _make_holiday_payloads():
    def make_item(day, name="쉼날", flag="Y"):
        return {"locdate": day, "dateName": name, "isHoliday": flag}

    def make_payload(total, item=None):
        return json.dumps(
            {
                "response": {
                    "body": {
                        "totalCount": total,
                        "items": {"item": item} if item else "",
                    }
                }
            }
        )

    invalid_items = [
        make_item(20240230),
        make_item("2024031"),
        make_item(20240312, ""),
        make_item(20240312, flag="y"),
        7,
        None,
        {},
    ]
    responses = [
        (
            "2019-12-01",
            200,
            make_payload(
                3,
                [
                    make_item(20191230, "설날 앞날"),
                    make_item("20191231"),
                    make_item(20191231, "둘째"),
                ],
            ),
        ),
        ("2023-06-01", 200, make_payload(1, make_item(20230601, " 큰추석 "))),
        (
            "2023-06-15",
            200,
            make_payload(2, [make_item(20230601, "고친 이름"), make_item(20230603)]),
        ),
        ("2024-03-01", 200, make_payload(8, [*invalid_items, make_item(20240309)])),
        ("2015-01-01", 200, make_payload(0, make_item(20150102))),
        ("2015-02-01", 200, make_payload(0)),
        ("2015-03-01", 500, make_payload(1, make_item(20150105))),
        ("2015-04-01", None, None),
        ("2015-05-01", 200, make_payload(1, make_item(20150105))[:-1]),
        ("2015-06-01", 200, make_payload(1, make_item(20150105)) + " and more"),
        ("2015-07-01", 200, make_payload(1, make_item(20150105)).replace('"', "'")),
        ("2015-08-01", 200, "[1, 2]"),
        ("2015-09-01", 200, ""),
        ("2021-01-01", 200, make_payload(1, make_item(20251027))),
    ]
    return [
        (fetch_id, date.fromisoformat(month), EDGE_CASE_DAYS[-1], status, payload)
        for fetch_id, (month, status, payload) in enumerate(responses)
    ]


def _make_booking_slots(rng):
    keys = [
        (rng.choice([1, 1, 2]), _add_jitter(rng, _random_dense_timestamp(rng, SLOT)))
        for _ in range(500)
    ]
    keys += [
        (rng.choice([3, 4]), _random_sparse_timestamp(rng, SLOT)) for _ in range(60)
    ]
    keys += [
        (7, parse_ts("2016-02-29 03:00")),
        (42, parse_ts("2016-02-29 09:00")),
        (43, None),
        (1, None),
    ]
    rows = []
    for record_id, (site_id, ts) in enumerate(keys + rng.sample(keys, 60)):
        counts = {
            column: _randomly_null(rng, rng.randrange(-1, 60), 0.03)
            for column in DEPARTMENT_COLUMNS
        }
        total = rng.choice(
            [sum(count or 0 for count in counts.values())] * 6
            + [None, -7, 1_000, 100_000_000]
        )
        rows.append(
            {"record_id": record_id, "site_id": site_id, "ts": ts, "bk_total": total}
            | counts
        )
    return rows


def _make_slot_history(rng):
    slots = {(1, _random_dense_timestamp(rng, SLOT)) for _ in range(700)} | {
        (2, _random_sparse_timestamp(rng, SLOT)) for _ in range(40)
    }
    slots |= {(3, EDGE_CASE_DAYS[-1])} | {
        (4, EDGE_CASE_DAYS[-1] + SLOT * step) for step in range(5)
    }
    rows = []
    for site_id, ts in sorted(slots):
        row = (
            {"site_id": site_id, "ts": ts, "is_holiday": int(rng.random() < 0.2)}
            | _random_weather_measures(rng)
            | _random_air_measures(rng)
        )
        row |= {column: rng.randrange(40) for column in DEPARTMENT_COLUMNS}
        late_holiday_names = ["only at the end"] if ts > parse_ts("2025-10-31") else []
        row |= {
            "holiday_name": rng.choice(
                [None, "", rng.choice(HOLIDAY_NAMES), *late_holiday_names]
            ),
            "bk_total": rng.choice([0, 40, 120, 200, 1_000, rng.randrange(600)]),
            "temp_c": None if site_id == 4 else _randomly_null(rng, row["temp_c"]),
            "pm10_grade": _randomly_null(rng, rng.randrange(4)),
            "pm25_grade": _randomly_null(rng, rng.randrange(4)),
            "parked": 50 if site_id == 4 else rng.randrange(300),
        }
        rows.append(row)
    return rows


def _random_forecast_slot(rng):
    return (
        rng.choice(EDGE_CASE_DAYS[-3:])
        + DAY * rng.randrange(2)
        + SLOT * rng.choice([0, 1, 17, 18, 25, 26, 37, 38])
    )


def _make_booking_events(rng):
    event_types = ["created"] * 4 + [
        "cancelled",
        "force_cancelled",
        "completed",
        "no_show",
        "CREATED",
        "reminder",
    ]
    return [
        {
            "event_id": event_id,
            "booking_id": rng.randrange(40)
            + rng.choice([0, 1_000_000, -5_000_000, 2**62]),
            "site_id": rng.choice([1, 1, 2, 4]),
            "department": rng.choice([*DEPARTMENTS, " eye", "", None]),
            "slot_ts": _randomly_null(rng, _random_forecast_slot(rng)),
            "event_type": rng.choice(event_types),
            "event_at": parse_ts("2024-03-01") + 9 * HOUR * rng.randrange(8),
        }
        for event_id in rng.sample(range(10_000), 400)
    ]


def _make_stored_forecasts(rng):
    def random_prediction():
        return rng.choice(
            [
                None,
                -0.99,
                -2.5,
                0,
                30,
                70,
                149.99,
                150.01,
                199.99,
                200,
                rng.randrange(30_000) / 100,
            ]
        )

    def random_issued_at():
        return parse_ts("2024-03-01") + 9 * HOUR * rng.randrange(6)

    return [
        (
            forecast_id,
            rng.choice([1, 1, 3, 4]),
            _random_forecast_slot(rng),
            rng.choice(HORIZONS),
            random_issued_at(),
            random_prediction(),
        )
        for forecast_id in rng.sample(range(10_000), 600)
    ]


def _make_forecast_requests(rng):
    invalid_targets = [
        None,
        "",
        "2024-02-30 10:00",
        "2024-03-10 24:00",
        "2024-3-9 10:00",
        "2024-03-09 10:00:00",
        "내일",
    ]
    rows = []
    for request_id in range(300):
        target = rng.choice([_random_forecast_slot(rng), parse_ts("2024-03-10 02:30")])
        lead_time = rng.choice([0, 6, 72, 240]) * HOUR + timedelta(
            seconds=rng.choice([-1, -0.5, 0, 0.5, 1])
        )
        required = {
            "forecast_type": rng.choice([*HORIZONS, *HORIZONS, "", "MID", " short"]),
            "month_no": rng.choice([3, 13]),
            "weekday_no": rng.randrange(-1, 8),
            "hour_no": target.hour,
            "minute_no": target.minute,
            "is_holiday": rng.randrange(2),
        } | _random_weather_measures(rng)
        optional = _random_air_measures(rng) | {
            column: rng.randrange(30) for column in ("pm10_grade", *DEPARTMENT_COLUMNS)
        }
        rows.append(
            {name: _randomly_null(rng, value, 0.04) for name, value in required.items()}
            | {
                name: _randomly_null(rng, value, 0.4)
                for name, value in optional.items()
            }
            | {
                "request_id": request_id,
                "site_id": rng.choice([1, 3]),
                "received_at": rng.choice(
                    [
                        target - lead_time,
                        parse_ts("2024-03-01") + 9 * HOUR * rng.randrange(6),
                    ]
                ),
                "target_datetime": rng.choice(
                    [f"{target:%Y-%m-%d %H:%M}"] * 4 + [rng.choice(invalid_targets)]
                ),
            }
        )
    return rows


def _outlooks(rng):
    """Generate outlooks with weather and air measures. They overlap in the near term and skip whole days later on."""
    as_of, rows = parse_ts("2025-10-24 09:00"), []
    for outlook_id in rng.sample(range(10_000), 150):
        horizon, hours_ahead = rng.choice(
            [("vshort", 8), ("short", 8), ("short", 90), ("mid", 260), ("MID", 260)]
        )
        start = (
            as_of
            + HOUR * rng.randrange(-3, hours_ahead)
            + rng.choice([0, 0, 1, 1.5]) * SLOT
        )
        timestamps = {
            "issued_at": as_of - HOUR * rng.randrange(3),
            "received_at": as_of + timedelta(seconds=rng.choice([-60, 0, 0.5])),
            "target_from": _randomly_null(rng, start),
            "target_until": _randomly_null(
                rng,
                start
                + HOUR * rng.choice([-1, 0, 0.25, 1, 3, 24 if horizon == "mid" else 2]),
            ),
        }
        measures = (
            _random_weather_measures(rng)
            | _random_air_measures(rng)
            | {"min_temp_c": -0.5, "max_temp_c": rng.randrange(200) / 10}
        )
        measures |= {"pm10_grade": rng.randrange(4), "pm25_grade": rng.randrange(4)}
        measures_with_nulls = {
            name: _randomly_null(rng, value, 0.3) for name, value in measures.items()
        }
        keys = {
            "outlook_id": outlook_id,
            "station_id": rng.randint(1, 3),
            "forecast_type": horizon,
        }
        rows.append(keys | timestamps | measures_with_nulls)
    return rows


def _make_what_if_scenarios(rng):
    return [
        {
            "scenario_id": i,
            "site_id": 1,
            "month_no": 3,
            "weekday_no": i % 8,
            "is_holiday": int(i > 15),
        }
        | {
            name: _randomly_null(rng, value)
            for name, value in (
                _random_weather_measures(rng) | _random_air_measures(rng)
            ).items()
        }
        | {
            "temp_c": 12,
            "rainfall_mm": rng.choice([0, 5]),
            "patients": rng.choice([0, 1, 1_250, 2_900, 2**31 - 1]),
        }
        for i in range(20)
    ]


def _make_events(rng):
    def random_value():
        return rng.choice(
            [
                None,
                float("nan"),
                float("inf"),
                30,
                80,
                0.1,
                59.9,
                rng.randrange(20_000) / 100,
            ]
        )

    def random_ts():
        return _randomly_null(
            rng, parse_ts("2024-03-08") + timedelta(seconds=rng.uniform(0, 5 * 86_400))
        )

    return [
        (
            i % 150,
            random_ts(),
            1,
            rng.choice(["view", "View", "", None]),
            random_value(),
            None,
        )
        for i in range(200)
    ]


def _make_landed_files():
    weather_header = "지점,일시,기온(°C),강수량(mm),풍속(m/s),습도(%),적설(cm)"
    # The malformed content below is intentional.
    text_by_path = {
        "air/plain.csv": "측정소명,측정일시,PM10,PM25\n나루구,2019123124,1,2\n나루구,2019123124,1,2\n\n나루구,2019123122.0,-999",
        "air/deep/한 글/quoted.csv": (
            f'{BOM}Address,"Station Name",pm 2.5 (ug/m3),Measure Date,station update,PM10,PM10\r\n'
            '"1, ""Main"" St","새 나루구, ""옥상""",-,2019123123,x,"7.5",9\r\n'
            ",a.c(x),1e2,2015010101,,NaN,\r\n"
            "x,abc(,1d,2015010102,x, 4 ,x\r\n"
            "x,나루구,5,2015023001,x,5,x\r\n"
            "x, Naru-gu ,1e999,2024031002,x,.5,x,surplus\r\n"
            " \r\n"
            "short\r\n"
        ),
        "air/no_pollutants.csv": "date,station,,date\n2023060101,나루,,\n",
        "air/header_only.csv": "DATE,STATION,PM10\n",
        "air/no_station.csv": "측정일시,PM10\n2019123124,1\n",
        "air/mark_only.csv": BOM,
        "air/empty.csv": "",
        "air/~$plain.csv": "측정소명,측정일시\n나루구,2019123124\n",
        "air/plain.CSV": "측정소명,측정일시\n나루구,2019123124\n",
        "airport/plain.csv": "측정소명,측정일시\n나루구,2019123124\n",
        "weather/weather_utf8.csv": (
            f"{BOM}{weather_header}\n1,2019-12-31 21:00,1.5,,2,50,\n1,2019-12-31 23:00:00,-,0.5,,5.5,1\n"
        ),
        "weather/weather_ 둘.csv": (
            f"{weather_header}\n1,2019-12-31 23:00,7,,,,\n1,2019-12-31 23:00,8,,,,\n2,2024-03-10 02:30,1"
        ),
        "weather/weather_.csv": "지점,날짜,기온(℃)\n1,2019-12-31 22:00,3\n",
        "weather/weather_ascii.csv": "a,b\n1,2\n",
        "weather/weather_empty.csv": "",
        "weather/old/weather_1.csv": f"{weather_header}\n1,2019-12-31 20:00,9,,,,\n",
        "weather/copy of weather_1.csv": f"{weather_header}\n1,2019-12-31 20:00,9,,,,\n",
    }
    contents = {path: text.encode() for path, text in text_by_path.items()}
    contents["air/binary.csv"] = contents["weather/weather_binary.csv"] = (
        b"\xff\xff\x00\x81"
    )
    contents["weather/weather_korean.csv"] = (
        '지점명,일시,"지점",기온(°C),기온(°C),습도(%)\r\n'
        '"똠, 방",2019-12-31 23:00,1,-0.5,99,40\r\n'
        "x,2020-01-01 00:00,1,1,1,1\r\n"
        "x,2023-06-01 00:00,x,1,1,99999999999\r\n"
        "x,2023-06-01 24:00,1,1,1,1\r\n"
        "x,2023-06-01 10:00:60,1,1,1,1\r\n"
        "x,2023-6-1 10:00,1,1,1,1\r\n"
        "\r\n"
        "x,2025-10-31 23:59:59,3,Infinity,1,+7"
    ).encode("cp949")
    return [
        (path, datetime(2025, 11, 1, len(path) % 2), content)
        for path, content in contents.items()
    ]
