-- The status of each request, and the required fields that it lacks.
SELECT request_id, site_id,
       CASE WHEN missing_fields <> '' THEN 'invalid'
            WHEN forecast_type NOT IN ('vshort', 'short', 'mid') THEN 'unknown_type'
            WHEN weekday_no < 0 OR weekday_no > 6 THEN 'error'
            ELSE 'accepted' END AS status,
       missing_fields
FROM (SELECT DISTINCT *,
             concat_ws(',',
                       if(forecast_type IS NULL, 'forecast_type', NULL),
                       if(month_no IS NULL, 'month_no', NULL),
                       if(weekday_no IS NULL, 'weekday_no', NULL),
                       if(hour_no IS NULL, 'hour_no', NULL),
                       if(minute_no IS NULL, 'minute_no', NULL),
                       if(is_holiday IS NULL, 'is_holiday', NULL),
                       if(temp_c IS NULL, 'temp_c', NULL),
                       if(rainfall_mm IS NULL, 'rainfall_mm', NULL)) AS missing_fields
      FROM forecast_requests)
