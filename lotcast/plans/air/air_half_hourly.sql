-- The graded half-hourly air series, interpolated and rounded in whole-number arithmetic.
-- uses: _hourly_air
WITH known AS (
    SELECT station_id, measure_name, ts, round(measured * 10)::HUGEINT AS amount FROM _hourly_air WHERE measured <> -999
), grid AS (
    SELECT station_id, measure_name, unnest(generate_series(min(ts), max(ts), INTERVAL 30 MINUTE)) AS ts
    FROM _hourly_air
    WHERE ts < '2020-01-01' OR ts >= '2023-06-01'
    GROUP BY station_id, measure_name, _hourly_air.ts < '2020-01-01'
), neighbours AS (
    SELECT *,
           if(amount IS NULL, NULL, ts) AS known_ts,
           last_value(known_ts IGNORE NULLS) OVER back AS t0, last_value(amount IGNORE NULLS) OVER back AS v0,
           last_value(known_ts IGNORE NULLS) OVER ahead AS t1, last_value(amount IGNORE NULLS) OVER ahead AS v1
    FROM (SELECT *, true AS is_slot FROM grid) FULL JOIN known USING (station_id, measure_name, ts)
    WINDOW back AS (PARTITION BY station_id, measure_name ORDER BY ts),
           ahead AS (PARTITION BY station_id, measure_name ORDER BY ts DESC)
), fractions AS (
    -- The value in tenths is exactly numerator / denominator.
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
               AS amount,
           CASE WHEN numerator IS NOT NULL THEN
               len(list_filter(if(measure_name = 'pm10', [300, 800, 1500], [150, 350, 750]),
                               lambda bound: numerator > bound * denominator)) END::INT AS grade
    FROM fractions
)
SELECT station_id, ts,
       max(amount) FILTER (measure_name = 'pm10') / 10 AS pm10,
       max(amount) FILTER (measure_name = 'pm25') / 10 AS pm25,
       max(grade) FILTER (measure_name = 'pm10') AS pm10_grade,
       max(grade) FILTER (measure_name = 'pm25') AS pm25_grade
FROM rounded
GROUP BY ALL
