-- Completeness of the hourly weather per station and study period.
WITH times AS (
    SELECT station_id, ts,
           CASE WHEN ts::DATE BETWEEN '2015-01-01' AND '2019-12-31' THEN 1
                WHEN ts::DATE BETWEEN '2023-06-01' AND '2025-10-31' THEN 2
                ELSE 0 END AS period_no,
           count(*) AS deliveries,
           count(DISTINCT [temp_c, rainfall_mm, wind_speed, humidity, snowfall_cm]) AS variants
    FROM weather_readings
    GROUP BY ALL
), periods AS (
    SELECT station_id, period_no, sum(deliveries)::BIGINT AS row_count, count(ts) AS time_count,
           count(DISTINCT ts::DATE) AS day_count, min(ts) AS first_ts, max(ts) AS last_ts,
           count(ts) FILTER (variants > 1) AS conflict_count
    FROM times
    GROUP BY ALL
), missing AS (
    SELECT station_id, period_no, count(*) AS hour_count
    FROM (SELECT *, unnest(generate_series(date_trunc('hour', first_ts), last_ts, INTERVAL 1 HOUR)) AS ts
          FROM periods
          WHERE period_no > 0)
    ANTI JOIN times USING (station_id, ts)
    WHERE ts >= first_ts
    GROUP BY ALL
)
SELECT periods.*, CASE WHEN period_no > 0 THEN coalesce(hour_count, 0) END AS missing_hours
FROM periods
LEFT JOIN missing USING (station_id, period_no)
