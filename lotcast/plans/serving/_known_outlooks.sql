-- Each slot of the run at 09:00 on 24 October 2025, with every weather and air outlook for its site that covers it.
WITH slots AS (
    SELECT site_id, TIMESTAMP '2025-10-24 09:00' AS as_of, as_of + step * INTERVAL 30 MINUTE AS target_ts,
           CASE WHEN step <= 12 THEN 'vshort' WHEN step <= 144 THEN 'short' ELSE 'mid' END AS forecast_type
    FROM (SELECT site_id, unnest(range(481)) AS step FROM sites)
), site_outlooks AS (
    SELECT site_id, o.* REPLACE (if(forecast_type = 'mid', (min_temp_c + max_temp_c) / 2, temp_c) AS temp_c)
    FROM outlook_stations JOIN weather_outlooks o ON station_id = weather_station_id
    UNION ALL BY NAME
    SELECT site_id, o.* FROM outlook_stations JOIN air_outlooks o ON station_id = air_station_id
)
SELECT s.site_id, target_ts, s.forecast_type, o.forecast_type AS outlook_type, o.* EXCLUDE (site_id, forecast_type)
FROM slots s
LEFT JOIN site_outlooks o
       ON o.site_id = s.site_id AND received_at <= as_of AND target_from <= target_ts AND target_ts < target_until
