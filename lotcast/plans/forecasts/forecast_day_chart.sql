-- The daily mean of the newest mid range forecasts.
-- uses: holiday_table
WITH newest AS (
    SELECT *,
           CASE WHEN holiday_date IS NOT NULL OR isodow(target_ts) = 7 THEN 'off'
                WHEN isodow(target_ts) = 6 THEN 'saturday'
                ELSE 'weekday' END AS day_kind
    FROM stored_forecasts
    LEFT JOIN holiday_table ON holiday_date = target_ts::DATE
    WHERE forecast_type = 'mid' AND predicted IS NOT NULL
    QUALIFY row_number() OVER (PARTITION BY site_id, target_ts ORDER BY issued_at DESC, forecast_id DESC) = 1
)
SELECT site_id, target_ts::DATE AS slot_date, day_kind, count(*) AS slot_count,
       (sum(round(predicted * 100)::HUGEINT) // (100 * count(*)))::INT AS mean_cars, mean_cars >= 150 AS is_busy
FROM newest
WHERE day_kind = 'off' OR hour(target_ts) BETWEEN 9 AND if(day_kind = 'saturday', 12, 18)
GROUP BY 1, 2, 3
