-- The accepted requests as their models get them.
-- uses: request_validation
SELECT DISTINCT request_id, forecast_type, month_no, weekday_no, hour_no,
       if(forecast_type = 'mid', minute_no, NULL) AS minute_no, is_holiday, temp_c, rainfall_mm,
       if(forecast_type <> 'mid', coalesce(wind_speed, 2), NULL) AS wind_speed,
       if(forecast_type <> 'mid', coalesce(humidity, 50), NULL) AS humidity,
       coalesce(snowfall_cm, 0) AS snowfall_cm,
       if(forecast_type = 'vshort', coalesce(pm10, 40), NULL) AS pm10,
       if(forecast_type = 'vshort', coalesce(pm25, 15), NULL) AS pm25,
       if(forecast_type = 'short', coalesce(pm10_grade, 1), NULL) AS pm10_grade,
       if(forecast_type = 'short', coalesce(pm25_grade, 1), NULL) AS pm25_grade,
       coalesce(bk_internal, 0) AS bk_internal,
       coalesce(bk_ortho, 0) AS bk_ortho,
       coalesce(bk_pediatric, 0) AS bk_pediatric,
       coalesce(bk_ent, 0) AS bk_ent,
       coalesce(bk_neurosurgery, 0) AS bk_neurosurgery,
       coalesce(bk_derma, 0) AS bk_derma,
       coalesce(bk_eye, 0) AS bk_eye,
       coalesce(bk_dental, 0) AS bk_dental,
       coalesce(bk_psychiatry, 0) AS bk_psychiatry,
       list_sum([0, bk_internal, bk_ortho, bk_pediatric, bk_ent, bk_neurosurgery,
                 bk_derma, bk_eye, bk_dental, bk_psychiatry])::INT AS bk_total
FROM forecast_requests
WHERE request_id IN (SELECT request_id FROM request_validation WHERE status = 'accepted')
