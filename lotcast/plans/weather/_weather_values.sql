-- Every delivered weather reading of the study periods, one row per measure.
-- uses: _study_weather
SELECT reading_id, station_id, ts,
       unnest(['temp_c', 'rainfall_mm', 'wind_speed', 'humidity', 'snowfall_cm']) AS measure_name,
       unnest([temp_c, rainfall_mm, wind_speed, humidity, snowfall_cm]) AS measured
FROM _study_weather
