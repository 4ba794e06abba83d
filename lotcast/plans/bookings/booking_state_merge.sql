-- The current state of every booking.
-- uses: _booking_changes
SELECT booking_id, site_id, department, slot_ts, event_type AS status, event_at AS changed_at, event_id
FROM _booking_changes
QUALIFY row_number() OVER (PARTITION BY booking_id ORDER BY event_at DESC, event_id DESC) = 1
