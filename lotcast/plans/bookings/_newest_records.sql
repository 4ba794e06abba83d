-- The last delivered record per site and time.
SELECT *
FROM booking_slots
WHERE ts IS NOT NULL
QUALIFY row_number() OVER (PARTITION BY site_id, ts ORDER BY record_id DESC) = 1
