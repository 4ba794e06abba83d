-- Hourly weather with sensor faults interpolated in time.
-- uses: _hourly_weather
WITH sensed AS (
    SELECT station_id, ts, rainfall_mm, snowfall_cm,
           unnest(['temp_c', 'wind_speed', 'humidity']) AS measure_name,
           unnest([temp_c, wind_speed, humidity]) AS measured
    FROM _hourly_weather
), neighbours AS (
    SELECT *,
           if(measured IS NULL, NULL, ts) AS known_ts,
           last_value(known_ts IGNORE NULLS) OVER back AS t0, last_value(measured IGNORE NULLS) OVER back AS v0,
           last_value(known_ts IGNORE NULLS) OVER ahead AS t1, last_value(measured IGNORE NULLS) OVER ahead AS v1
    FROM sensed
    WINDOW back AS (PARTITION BY station_id, measure_name ORDER BY ts),
           ahead AS (PARTITION BY station_id, measure_name ORDER BY ts DESC)
), filled AS (
    SELECT *, if(t1 > t0, v0 + (v1 - v0) * epoch(ts - t0) / epoch(t1 - t0), coalesce(v0, v1)) AS amount
    FROM neighbours
)
SELECT station_id, ts,
       max(amount) FILTER (measure_name = 'temp_c') AS temp_c,
       rainfall_mm,
       max(amount) FILTER (measure_name = 'wind_speed') AS wind_speed,
       max(amount) FILTER (measure_name = 'humidity') AS humidity,
       snowfall_cm,
       (count(amount) - count(measured))::INT AS filled_count
FROM filled
GROUP BY ALL
