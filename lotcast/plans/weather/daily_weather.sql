-- The weather per station and day.
-- uses: _hourly_weather
SELECT station_id, ts::DATE AS slot_date, count(*) AS reading_count,
       avg(temp_c) AS mean_temp_c, min(temp_c) AS min_temp_c, max(temp_c) AS max_temp_c,
       sum(rainfall_mm) AS rainfall_mm, sum(snowfall_cm) AS snowfall_cm
FROM _hourly_weather
GROUP BY ALL
