-- Size, repeats and nulls of each site's labelled slots.
SELECT site_id, count(*) AS delivered_rows, count(DISTINCT ts) AS slot_count, count(DISTINCT ts::DATE) AS day_count,
       count(DISTINCT ts) FILTER (temp_c IS NULL) AS null_temp_c,
       count(DISTINCT ts) FILTER (pm10_grade IS NULL) AS null_pm10_grade,
       count(DISTINCT ts) FILTER (pm25_grade IS NULL) AS null_pm25_grade,
       day_count - count(DISTINCT ts::DATE) FILTER (temp_c IS NOT NULL) AS days_without_temp,
       null_temp_c + null_pm10_grade + null_pm25_grade = 0 AS is_complete
FROM slot_history
GROUP BY site_id
