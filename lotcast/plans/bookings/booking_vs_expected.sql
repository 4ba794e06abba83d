-- Delivered against expected bookings per site and day.
-- uses: expected_bookings, _newest_records
SELECT site_id, slot_date,
       sum(e.bk_total)::BIGINT AS expected_total,
       coalesce(sum(r.bk_total), 0)::BIGINT AS booked_total,
       count(*) - count(record_id) AS missing_slots,
       booked_total / nullif(expected_total, 0) AS booked_ratio
FROM expected_bookings e
LEFT JOIN _newest_records r USING (site_id, ts)
WHERE site_id IN (SELECT site_id FROM booking_slots)
GROUP BY site_id, slot_date
