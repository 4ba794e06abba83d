-- The last correction per station and hour, one row per pollutant.
-- uses: _timed_air
SELECT station_id, ts, unnest(['pm10', 'pm25']) AS measure_name, unnest([pm10, pm25]) AS measured
FROM (SELECT * FROM _timed_air QUALIFY row_number() OVER (PARTITION BY station_id, ts ORDER BY reading_id DESC) = 1)
