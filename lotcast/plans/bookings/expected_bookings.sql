-- The bookings that each site can expect per slot.
-- uses: slot_calendar, off_day_streaks
WITH weighted AS (
    SELECT site_id, ts, slot_date, is_holiday,
           CASE WHEN weekday_no = 5 AND ts::TIME BETWEEN '09:00' AND '10:30' THEN 0.5
                WHEN weekday_no = 5 AND ts::TIME BETWEEN '11:00' AND '12:30' THEN 0.3
                WHEN weekday_no = 5 THEN 0
                WHEN ts::TIME BETWEEN '09:00' AND '11:00' THEN 0.6
                WHEN ts::TIME BETWEEN '11:30' AND '12:00' THEN 0.25
                WHEN ts::TIME BETWEEN '12:30' AND '13:00' THEN 0.1
                WHEN ts::TIME BETWEEN '13:30' AND '15:00' THEN 0.35
                WHEN ts::TIME BETWEEN '15:30' AND '17:00' THEN 0.2
                WHEN ts::TIME BETWEEN '17:30' AND '18:30' THEN 0.1
                ELSE 0 END
           * CASE WHEN weekday_no = 0 THEN 1.15 WHEN weekday_no = 4 AND ts::TIME >= '13:30' THEN 0.85 ELSE 1 END
           * rush_factor::DECIMAL(2, 1) AS weight,
           if(month_no IN (3, 4, 5, 9, 10, 11), 1.3, 1.0) AS season
    FROM slot_calendar
    JOIN off_day_streaks USING (site_id, slot_date)
)
SELECT site_id, ts, slot_date, is_holiday, weight::DOUBLE AS final_weight,
       trunc(80 * weight)::INT AS bk_internal,
       trunc(60 * weight)::INT AS bk_ortho,
       trunc(50 * weight * season)::INT AS bk_pediatric,
       trunc(45 * weight * season)::INT AS bk_ent,
       trunc(35 * weight)::INT AS bk_neurosurgery,
       trunc(30 * weight)::INT AS bk_derma,
       trunc(35 * weight)::INT AS bk_eye,
       trunc(30 * weight)::INT AS bk_dental,
       trunc(20 * weight)::INT AS bk_psychiatry,
       bk_internal + bk_ortho + bk_pediatric + bk_ent + bk_neurosurgery
           + bk_derma + bk_eye + bk_dental + bk_psychiatry AS bk_total
FROM weighted
