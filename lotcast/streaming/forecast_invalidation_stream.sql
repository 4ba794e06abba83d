-- The forecasts that no later booking change has withdrawn.
-- uses: _booking_changes
SELECT *
FROM stored_forecasts f
WHERE NOT EXISTS (SELECT 1 FROM _booking_changes c
                  WHERE c.site_id = f.site_id AND c.slot_ts = f.target_ts AND c.event_at > f.issued_at)
