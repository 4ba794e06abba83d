-- The distinct events that change a booking.
SELECT DISTINCT * EXCLUDE (remark)
FROM booking_events
WHERE event_type IN ('created', 'cancelled', 'force_cancelled', 'completed', 'no_show')
