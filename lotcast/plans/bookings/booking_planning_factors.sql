-- The planners' factors for every bookable slot.
-- uses: slot_calendar, off_day_streaks
SELECT site_id, ts,
       ([1.0, 1.2, 1.3, 1.4, 1.55][least(previous_streak, 4) + 1]
        * [1.3, 1.2, 1.0, 1.0, 1.15, 1.4][weekday_no + 1]
        * CASE WHEN ts::TIME < '10:00' THEN 1.2
               WHEN ts::TIME < '11:30' THEN 1.4
               WHEN ts::TIME < '12:30' THEN 0.8
               WHEN ts::TIME < '13:30' THEN 0.1
               WHEN ts::TIME < '15:30' THEN 1.3
               WHEN ts::TIME < '17:30' THEN 1.0
               ELSE 0.7 END)::DOUBLE AS general_factor,
       general_factor * if(month_no IN (3, 4, 9, 10, 11, 12, 1), 1.3, 1) AS pediatric_ent_factor,
       general_factor * if(month_no IN (12, 1, 2), 1.25, 1) AS ortho_factor,
       general_factor * if(month_no IN (3, 4, 5), 1.2, 1) AS eye_factor,
       general_factor * if(month_no IN (7, 8), 1.15, 1) AS derma_factor
FROM slot_calendar
JOIN off_day_streaks USING (site_id, slot_date)
WHERE is_off = 0 AND hour_no BETWEEN 9 AND if(weekday_no = 5, 12, 18)
