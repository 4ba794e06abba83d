-- Per slot, the last issued value of each measure that its horizon uses.
-- uses: _known_outlooks
SELECT site_id, target_ts, forecast_type, temp_c, rainfall_mm,
       if(forecast_type != 'mid', wind_speed, NULL) AS wind_speed,
       if(forecast_type != 'mid', humidity, NULL) AS humidity,
       snowfall_cm,
       if(forecast_type = 'vshort', pm10, NULL) AS pm10, if(forecast_type = 'vshort', pm25, NULL) AS pm25,
       if(forecast_type = 'short', pm10_grade, NULL) AS pm10_grade,
       if(forecast_type = 'short', pm25_grade, NULL) AS pm25_grade
FROM (SELECT site_id, target_ts, forecast_type,
             any_value(COLUMNS('^(temp_c|rainfall_mm|wind_speed|humidity|snowfall_cm|pm.*)$')
                       ORDER BY issued_at DESC, outlook_id DESC) FILTER (outlook_type = forecast_type)
      FROM _known_outlooks
      GROUP BY site_id, target_ts, forecast_type)
