-- The smoothed bookings with the weather and air of each site's stations, before any default is filled in.
-- uses: booking_rolling_mean, weather_half_hourly, air_half_hourly
SELECT b.*, w.* EXCLUDE (station_id, ts), a.* EXCLUDE (station_id, ts),
       w.ts IS NOT NULL AS has_weather, a.ts IS NOT NULL AS has_air
FROM booking_rolling_mean b
LEFT JOIN sites s ON s.site_id = b.site_id
LEFT JOIN weather_half_hourly w ON w.station_id = s.weather_station_id AND w.ts = b.ts
LEFT JOIN air_half_hourly a ON a.station_id = s.air_station_id AND a.ts = b.ts
