-- The inputs of the very short and short range models.
-- uses: _slots
SELECT site_id, ts, month(ts)::INT AS month_no, (isodow(ts) - 1)::INT AS weekday_no, hour(ts)::INT AS hour_no,
       is_holiday,
       CASE WHEN holiday_name <> '' THEN dense_rank() OVER (ORDER BY nullif(holiday_name, '') NULLS LAST) - 1 END::INT
           AS holiday_index,
       bk_internal, bk_ortho, bk_pediatric, bk_ent, bk_neurosurgery, bk_derma, bk_eye, bk_dental, bk_psychiatry,
       bk_total, temp_c, rainfall_mm, wind_speed, humidity, snowfall_cm, pm10, pm25, pm10_grade, pm25_grade, parked
FROM _slots
