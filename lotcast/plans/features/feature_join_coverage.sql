-- Booking slots that find no weather or air.
-- uses: _joined_slots
SELECT site_id, count(*) AS slot_count,
       count(*) FILTER (NOT has_weather) AS no_weather_slots,
       count(*) FILTER (NOT has_air) AS no_air_slots,
       count(*) FILTER (list_count([temp_c, rainfall_mm, wind_speed, humidity, snowfall_cm, pm10, pm25]) < 7)
           AS incomplete_slots
FROM _joined_slots
GROUP BY ALL
