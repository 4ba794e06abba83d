-- The inputs of the mid range model.
-- uses: _operating_slots
SELECT site_id, ts, month(ts)::INT AS month_no, (isodow(ts) - 1)::INT AS weekday_no, hour(ts)::INT AS hour_no,
       minute(ts)::INT AS minute_no, is_holiday,
       CASE WHEN holiday_name <> '' THEN dense_rank() OVER (ORDER BY nullif(holiday_name, '') NULLS LAST) - 1 END::INT
           AS holiday_index,
       bk_internal, bk_ortho, bk_pediatric, bk_ent, bk_neurosurgery, bk_derma, bk_eye, bk_dental, bk_psychiatry,
       bk_total, avg(temp_c) OVER whole_day AS temp_c, sum(rainfall_mm) OVER whole_day AS rainfall_mm,
       sum(snowfall_cm) OVER whole_day AS snowfall_cm, parked
FROM _operating_slots
WINDOW whole_day AS (PARTITION BY site_id, ts::DATE)
