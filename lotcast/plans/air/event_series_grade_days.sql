-- Half hours per grade and day of each event type's upsampled hourly means.
WITH hourly AS (
    SELECT event_type, date_trunc('hour', ts) AS hour_start, avg(value) AS mean_value
    FROM events
    WHERE event_type IS NOT NULL AND ts IS NOT NULL AND isfinite(value)
    GROUP BY ALL
), grid AS (
    SELECT event_type, unnest(generate_series(min(hour_start), max(hour_start), INTERVAL 30 MINUTE)) AS ts
    FROM hourly
    GROUP BY event_type
), neighbours AS (
    SELECT *,
           if(mean_value IS NULL, NULL, ts) AS known_ts,
           last_value(known_ts IGNORE NULLS) OVER back AS t0, last_value(mean_value IGNORE NULLS) OVER back AS v0,
           last_value(known_ts IGNORE NULLS) OVER ahead AS t1, last_value(mean_value IGNORE NULLS) OVER ahead AS v1
    FROM grid LEFT JOIN (SELECT event_type, hour_start AS ts, mean_value FROM hourly) USING (event_type, ts)
    WINDOW back AS (PARTITION BY event_type ORDER BY ts),
           ahead AS (PARTITION BY event_type ORDER BY ts DESC)
), points AS (
    SELECT *, round(if(t1 > t0, v0 + (v1 - v0) * epoch(ts - t0) / epoch(t1 - t0), v0), 6) AS amount FROM neighbours
)
SELECT event_type, ts::DATE AS slot_date, (amount > 30)::INT + (amount > 80)::INT + (amount > 150)::INT AS grade,
       count(*) AS slot_count
FROM points
GROUP BY ALL
