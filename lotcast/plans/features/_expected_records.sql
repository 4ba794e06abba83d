-- The expected bookings in the shape of delivered ones.
-- uses: expected_bookings
SELECT * EXCLUDE (slot_date, is_holiday, final_weight) FROM expected_bookings
