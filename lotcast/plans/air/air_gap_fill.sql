-- Hourly air values with all error codes cleared and filled, and how each was obtained.
-- uses: _hourly_air
WITH cleared AS (
    SELECT *, if(measured IN (-999, -99, -1), NULL, measured) AS usable FROM _hourly_air
), neighbours AS (
    SELECT *,
           if(usable IS NULL, NULL, ts) AS known_ts,
           last_value(known_ts IGNORE NULLS) OVER back AS t0, last_value(usable IGNORE NULLS) OVER back AS v0,
           last_value(known_ts IGNORE NULLS) OVER ahead AS t1, last_value(usable IGNORE NULLS) OVER ahead AS v1
    FROM cleared
    WINDOW back AS (PARTITION BY station_id, measure_name ORDER BY ts),
           ahead AS (PARTITION BY station_id, measure_name ORDER BY ts DESC)
), filled AS (
    SELECT station_id, ts, measure_name,
           CASE WHEN t0 = ts THEN 'measured'
                WHEN t1 > t0 THEN 'interpolated'
                WHEN t0 IS NOT NULL THEN 'carried_forward'
                WHEN t1 IS NOT NULL THEN 'carried_back'
                ELSE 'none' END AS origin,
           if(t1 > t0, v0 + (v1 - v0) * epoch(ts - t0) / epoch(t1 - t0), coalesce(v0, v1)) AS amount
    FROM neighbours
)
SELECT station_id, ts,
       max(amount) FILTER (measure_name = 'pm10') AS pm10,
       max(amount) FILTER (measure_name = 'pm25') AS pm25,
       max(origin) FILTER (measure_name = 'pm10') AS pm10_source,
       max(origin) FILTER (measure_name = 'pm25') AS pm25_source
FROM filled
GROUP BY ALL
