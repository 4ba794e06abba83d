-- The feature rows without their label.
-- uses: _joined_slots, holiday_table
SELECT site_id, ts, ts::DATE AS slot_date, hour(ts)::INT AS hour_no, minute(ts)::INT AS minute_no,
       (holiday_date IS NOT NULL OR isodow(ts) = 7)::INT AS is_holiday, coalesce(holiday_name, '') AS holiday_name,
       bk_internal, bk_ortho, bk_pediatric, bk_ent, bk_neurosurgery, bk_derma, bk_eye, bk_dental, bk_psychiatry,
       bk_total, temp_c, coalesce(rainfall_mm, 0) AS rainfall_mm, coalesce(wind_speed, 0) AS wind_speed,
       coalesce(humidity, 50) AS humidity, coalesce(snowfall_cm, 0) AS snowfall_cm,
       coalesce(pm10, 30) AS pm10, coalesce(pm25, 15) AS pm25, pm10_grade, pm25_grade
FROM _joined_slots
LEFT JOIN holiday_table ON holiday_date = ts::DATE
