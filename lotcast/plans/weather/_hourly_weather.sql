-- The last correction per station and hour, with no rain or snow as 0.
-- uses: _study_weather
SELECT * REPLACE (coalesce(rainfall_mm, 0) AS rainfall_mm, coalesce(snowfall_cm, 0) AS snowfall_cm)
FROM _study_weather
QUALIFY row_number() OVER (PARTITION BY station_id, ts ORDER BY reading_id DESC) = 1
