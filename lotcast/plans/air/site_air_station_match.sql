-- The air stations whose name contains each site's district.
-- uses: _timed_air
SELECT site_id, station_id, count(DISTINCT ts) AS hour_count, min(ts) AS first_ts, max(ts) AS last_ts,
       coalesce(station_id = air_station_id, false) AS is_assigned
FROM sites
JOIN _timed_air ON district <> '' AND contains(station_name, district)
GROUP BY ALL
