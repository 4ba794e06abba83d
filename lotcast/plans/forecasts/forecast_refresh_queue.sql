-- The slots with booking changes after their last forecast.
-- uses: _booking_changes
SELECT f.site_id, target_ts, last_issued_at, count(*) AS change_count, count(DISTINCT booking_id) AS booking_count,
       min(event_at) AS outdated_since
FROM (SELECT site_id, target_ts, max(issued_at) AS last_issued_at FROM stored_forecasts GROUP BY ALL) f
JOIN _booking_changes c ON c.site_id = f.site_id AND slot_ts = target_ts AND event_at > last_issued_at
GROUP BY ALL
