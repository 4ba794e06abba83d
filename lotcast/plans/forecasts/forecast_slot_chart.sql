-- The newest very short or short range forecast per site and slot.
SELECT site_id, target_ts, forecast_id, forecast_type, issued_at,
       try_cast(trunc(predicted) AS BIGINT) AS predicted_cars, predicted >= 200 AS is_full
FROM stored_forecasts
WHERE forecast_type IN ('vshort', 'short') AND predicted IS NOT NULL
QUALIFY row_number() OVER (PARTITION BY site_id, target_ts ORDER BY issued_at DESC, forecast_id DESC) = 1
