-- The half-hourly weather series, interpolated and rounded in whole-number arithmetic.
-- uses: _hourly_weather
WITH measures AS (
    SELECT station_id, ts,
           unnest(['temp_c', 'rainfall_mm', 'wind_speed', 'humidity', 'snowfall_cm']) AS measure_name,
           unnest([temp_c * 10, rainfall_mm * 10, wind_speed * 10, humidity, snowfall_cm * 10]) AS scaled
    FROM _hourly_weather
), known AS (
    SELECT station_id, measure_name, ts, round(scaled)::HUGEINT AS amount FROM measures WHERE scaled IS NOT NULL
), grid AS (
    SELECT station_id, measure_name, slot AS ts
    FROM (SELECT station_id, measure_name, min(ts) AS first_ts,
                 unnest(generate_series(date_trunc('hour', min(ts)), max(ts), INTERVAL 30 MINUTE)) AS slot
          FROM measures
          GROUP BY station_id, measure_name, ts < '2020-01-01')
    WHERE slot >= first_ts
), neighbours AS (
    SELECT *,
           if(amount IS NULL, NULL, ts) AS known_ts,
           last_value(known_ts IGNORE NULLS) OVER back AS t0, last_value(amount IGNORE NULLS) OVER back AS v0,
           last_value(known_ts IGNORE NULLS) OVER ahead AS t1, last_value(amount IGNORE NULLS) OVER ahead AS v1
    FROM (SELECT *, true AS is_slot FROM grid) FULL JOIN known USING (station_id, measure_name, ts)
    WINDOW back AS (PARTITION BY station_id, measure_name ORDER BY ts),
           ahead AS (PARTITION BY station_id, measure_name ORDER BY ts DESC)
), fractions AS (
    -- The value in its unit of rounding is exactly numerator / denominator.
    SELECT station_id, measure_name, ts,
           if(t1 > t0, v0 * date_diff('microsecond', ts, t1) + v1 * date_diff('microsecond', t0, ts), coalesce(v0, v1))
               AS numerator,
           if(t1 > t0, date_diff('microsecond', t0, t1), 1)::HUGEINT AS denominator
    FROM neighbours
    WHERE is_slot
), rounded AS (
    SELECT *,
           abs(numerator) // denominator AS whole,
           2 * (abs(numerator) % denominator) AS twice_rest,
           sign(numerator) * (whole + (twice_rest > denominator OR twice_rest = denominator AND whole % 2 = 1)::INT)
               AS amount
    FROM fractions
)
SELECT station_id, ts,
       max(amount) FILTER (measure_name = 'temp_c') / 10 AS temp_c,
       max(amount) FILTER (measure_name = 'rainfall_mm') / 10 AS rainfall_mm,
       max(amount) FILTER (measure_name = 'wind_speed') / 10 AS wind_speed,
       max(amount) FILTER (measure_name = 'humidity')::INT AS humidity,
       max(amount) FILTER (measure_name = 'snowfall_cm') / 10 AS snowfall_cm
FROM rounded
GROUP BY ALL
