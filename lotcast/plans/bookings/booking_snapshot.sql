-- The bookings that were open at the start of 24 October 2025 for a slot from then on.
-- uses: _booking_changes
SELECT booking_id, site_id, department, slot_ts, event_type AS status, event_at AS changed_at, event_id
FROM _booking_changes
WHERE event_at <= '2025-10-24 00:00'
QUALIFY row_number() OVER (PARTITION BY booking_id ORDER BY event_at DESC, event_id DESC) = 1
    AND event_type = 'created' AND slot_ts >= '2025-10-24 00:00'
    AND department IN ('internal', 'ortho', 'pediatric', 'ent', 'neurosurgery', 'derma', 'eye', 'dental', 'psychiatry')
