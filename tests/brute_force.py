"""Naive pure-Python reference implementations of the jobs' file parsing and time series logic."""

import csv
import math
import re
from collections import defaultdict
from datetime import datetime, timedelta
from fractions import Fraction

from tests.helpers import SLOT, parse_ts

BOM = "\N{BYTE ORDER MARK}"
AIR_HEADER_ALIASES = {
    "time": ["측정일시", "DATE"],
    "station": ["측정소명", "STATION"],
    "pm10": ["PM10"],
    "pm25": ["PM2.5", "PM25"],
}
WEATHER_HEADERS = {
    "station_id": "지점",
    "ts": "일시",
    "temp_c": "기온(°C)",
    "rainfall_mm": "강수량(mm)",
    "wind_speed": "풍속(m/s)",
    "humidity": "습도(%)",
    "snowfall_cm": "적설(cm)",
}


def group_by(rows, key):
    groups = defaultdict(list)
    for row in rows:
        groups[key(row)].append(row)
    return groups


def _decode(content, encodings):
    for encoding in encodings if content else ():
        try:
            return encoding, content.decode(encoding).removeprefix(BOM)
        except UnicodeDecodeError:
            pass
    return None, None


def _parse_csv(text):
    header, *lines = re.split("\r?\n", text)
    return next(csv.reader([header]), []), [
        next(csv.reader([line])) for line in lines if line
    ]


def _get_field(fields, columns, name):
    return (
        fields[columns.index(name)]
        if name in columns and columns.index(name) < len(fields)
        else None
    )


def _parse_number(text, number_type=float, limit=math.inf):
    try:
        return number_type(text) if abs(number_type(text)) < limit else None
    except (TypeError, ValueError):
        return None


def _parse_hour_code(text):
    if not re.fullmatch(r"[0-9]{10}(\.0)?", text or ""):
        return None
    try:
        return datetime(int(text[:4]), int(text[4:6]), int(text[6:8])) + timedelta(
            hours=int(text[8:10])
        )
    except ValueError:
        return None


def _parse_study_timestamp(text):
    if not re.fullmatch(r"\d{4}-\d\d-\d\d ([01]\d|2[0-3]):\d\d(:\d\d)?", text or ""):
        return None
    try:
        ts = parse_ts(text)
    except ValueError:
        return None
    return (
        ts
        if 2015 <= ts.year <= 2019
        or parse_ts("2023-06-01") <= ts < parse_ts("2025-11-01")
        else None
    )


def classify_header(header):
    normalized = header.replace(" ", "").upper()
    return next(
        (
            column
            for column, aliases in AIR_HEADER_ALIASES.items()
            if any(alias in normalized for alias in aliases)
        ),
        None,
    )


def parse_air_file(file):
    """Return an air quality file's status, header and (station name, timestamp, pm10, pm25) records."""
    name = file["file_path"].split("/")[-1]
    _, text = _decode(file["file_bytes"], ["utf-8"])
    if not name.endswith(".csv"):
        return "ignored", [], []
    if name.startswith("~$"):
        return "lock", [], []
    if text is None:
        return "unreadable", [], []
    header, lines = _parse_csv(text)
    columns = [classify_header(name) for name in header]
    if "time" not in columns or "station" not in columns:
        return "wrong_layout", header, []
    rows = [
        [
            _get_field(line, columns, column)
            for column in ("station", "time", "pm10", "pm25")
        ]
        for line in lines
    ]
    return (
        "loaded",
        header,
        [
            (name, _parse_hour_code(code), _parse_number(pm10), _parse_number(pm25))
            for name, code, pm10, pm25 in rows
        ],
    )


def parse_weather_file(file):
    """Return a weather file's status, encoding, missing columns and rows. Times outside the study periods are null."""
    if not re.fullmatch(r"weather/weather_[^/]*\.csv", file["file_path"]):
        return "ignored", None, None, []
    encoding, text = _decode(file["file_bytes"], ["cp949", "utf-8"])
    if text is None:
        return "unreadable", None, None, []
    header, lines = _parse_csv(text)
    rows = []
    for line in lines:
        station, ts, temp, rain, wind, humidity, snow = (
            _get_field(line, header, h) for h in WEATHER_HEADERS.values()
        )
        measures = (
            _parse_number(temp),
            _parse_number(rain),
            _parse_number(wind),
            _parse_number(humidity, int, 2**31),
            _parse_number(snow),
        )
        rows.append(
            (_parse_number(station, int, 2**63), _parse_study_timestamp(ts), *measures)
        )
    return (
        "loaded",
        encoding,
        ",".join(name for name, h in WEATHER_HEADERS.items() if h not in header),
        rows,
    )


def get_latest_weather_records(files):
    """Return the last delivered record per station and hour, with its source file path."""
    latest = {}
    for file in sorted(files, key=lambda file: (file["landed_at"], file["file_path"])):
        latest |= {
            row[:2]: (*row, file["file_path"])
            for row in parse_weather_file(file)[3]
            if None not in row[:2]
        }
    return list(latest.values())


def interpolate_at(points, ts):
    """Linearly interpolate at ``ts`` using exact arithmetic. ``points`` maps timestamps to values or ``None``."""
    known = {time: value for time, value in points.items() if value is not None}
    if not known:
        return None
    prev_ts = max((time for time in known if time <= ts), default=min(known))
    next_ts = min((time for time in known if time >= ts), default=max(known))
    prev_value = Fraction(str(known[prev_ts]))
    next_value = Fraction(str(known[next_ts]))
    if prev_ts == next_ts:
        return prev_value
    weight = Fraction(
        (ts - prev_ts) // timedelta.resolution,
        (next_ts - prev_ts) // timedelta.resolution,
    )
    return prev_value + (next_value - prev_value) * weight


def slots_between(timestamps):
    """Return the slots from the first to the last timestamp on each side of the gap between study periods."""
    segments = []
    for ts in sorted(
        ts for ts in timestamps if ts.year < 2020 or ts >= parse_ts("2023-06-01")
    ):
        prev_ts = segments[-1][-1] if segments else None
        if prev_ts is None or prev_ts.year < 2020 <= ts.year:
            segments.append([])
        segments[-1].append(ts)
    slots = []
    for segment in segments:
        first_slot = segment[0] + (datetime.min - segment[0]) % SLOT
        slots += [
            first_slot + SLOT * step
            for step in range((segment[-1] - first_slot) // SLOT + 1)
        ]
    return slots


def round_half_even(value, places=1):
    """Round an exact value using half-to-even rounding."""
    return None if value is None else float(round(value, places))
