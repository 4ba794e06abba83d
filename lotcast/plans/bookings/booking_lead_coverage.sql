-- Per site and lead, the bookings that were open some days before their slot, at its start, and both.
-- uses: _booking_changes
WITH asked AS (
    SELECT DISTINCT booking_id, site_id, slot_ts, lead_days::INT AS lead_days
    FROM _booking_changes, range(11) AS leads(lead_days)
    WHERE slot_ts <= (SELECT max(event_at) FROM booking_events)
), states AS (
    SELECT asked.*,
           coalesce(
               change.event_type = 'created' AND change.site_id = asked.site_id AND change.slot_ts = asked.slot_ts
               AND change.department IN (
                   'internal', 'ortho', 'pediatric', 'ent', 'neurosurgery', 'derma', 'eye', 'dental', 'psychiatry'
               ),
               false
           ) AS is_open
    FROM asked
    LEFT JOIN _booking_changes AS change
        ON change.booking_id = asked.booking_id AND change.event_at <= asked.slot_ts - to_days(lead_days)
    QUALIFY row_number() OVER (
        PARTITION BY asked.booking_id, asked.site_id, asked.slot_ts, lead_days ORDER BY event_at DESC, event_id DESC
    ) = 1
)
SELECT site_id, early.lead_days,
       count(*) FILTER (early.is_open) AS early_count,
       count(*) FILTER (at_start.is_open) AS final_count,
       count(*) FILTER (early.is_open AND at_start.is_open) AS kept_count,
       kept_count / nullif(final_count, 0) AS known_share
FROM states AS early
JOIN states AS at_start USING (booking_id, site_id, slot_ts)
WHERE early.lead_days > 0 AND at_start.lead_days = 0 AND (early.is_open OR at_start.is_open)
GROUP BY site_id, early.lead_days
