-- The slots' outlooks, with each missing temperature and rain taken from the first other source that has one.
-- uses: _known_outlooks, site_slot_outlooks
WITH short_range AS (
    SELECT site_id, target_ts,
           any_value(temp_c ORDER BY issued_at DESC, outlook_id DESC) AS short_temp,
           any_value(rainfall_mm ORDER BY issued_at DESC, outlook_id DESC) AS short_rain
    FROM _known_outlooks
    WHERE forecast_type = 'vshort' AND outlook_type = 'short'
    GROUP BY site_id, target_ts
), slots AS (
    SELECT * FROM site_slot_outlooks LEFT JOIN short_range USING (site_id, target_ts)
), medians AS (
    SELECT target_ts, forecast_type,
           median(coalesce(temp_c, short_temp)) AS median_temp, median(coalesce(rainfall_mm, short_rain)) AS median_rain
    FROM slots
    GROUP BY target_ts, forecast_type
), stand_ins AS (
    SELECT target_ts, median_temp, median_rain,
           coalesce(lag(median_temp IGNORE NULLS) OVER alike, lead(median_temp IGNORE NULLS) OVER alike) AS near_temp,
           coalesce(lag(median_rain IGNORE NULLS) OVER alike, lead(median_rain IGNORE NULLS) OVER alike) AS near_rain
    FROM medians
    WINDOW alike AS (PARTITION BY forecast_type = 'mid' ORDER BY target_ts)
)
SELECT site_id, target_ts, forecast_type,
       coalesce(s.temp_c, short_temp, median_temp, near_temp) AS temp_c,
       coalesce(s.rainfall_mm, short_rain, median_rain, near_rain) AS rainfall_mm,
       wind_speed, humidity, snowfall_cm, pm10, pm25, pm10_grade, pm25_grade,
       CASE WHEN s.temp_c IS NOT NULL THEN 'own' WHEN short_temp IS NOT NULL THEN 'short_range'
            WHEN median_temp IS NOT NULL THEN 'other_sites' WHEN near_temp IS NOT NULL THEN 'other_slot'
       END AS temp_source,
       CASE WHEN s.rainfall_mm IS NOT NULL THEN 'own' WHEN short_rain IS NOT NULL THEN 'short_range'
            WHEN median_rain IS NOT NULL THEN 'other_sites' WHEN near_rain IS NOT NULL THEN 'other_slot'
       END AS rain_source
FROM slots s JOIN stand_ins USING (target_ts)
