-- Physically implausible weather values.
-- uses: _weather_values
SELECT DISTINCT *
FROM (SELECT reading_id, measure_name, station_id, ts, measured,
             CASE measure_name
                 WHEN 'temp_c' THEN CASE WHEN measured >= 45 THEN 'too_high' WHEN measured <= -30 THEN 'too_low' END
                 WHEN 'humidity' THEN CASE WHEN measured > 100 THEN 'too_high' WHEN measured < 0 THEN 'too_low' END
                 WHEN 'wind_speed' THEN CASE WHEN measured > 50 THEN 'too_high' END
             END AS problem,
             reading_id = max(reading_id) OVER (PARTITION BY station_id, ts) AS is_current
      FROM _weather_values)
WHERE problem IS NOT NULL
