-- The newest usable forecast of each site, slot and horizon, if a booking for the slot has changed since.
-- uses: _booking_changes
SELECT site_id, target_ts, forecast_type, issued_at, 'stored' AS origin, forecast_id AS origin_id,
       try_cast(trunc(predicted) AS BIGINT) AS predicted_cars, changed_at
FROM (SELECT *
      FROM stored_forecasts
      WHERE predicted IS NOT NULL
      QUALIFY row_number() OVER (PARTITION BY site_id, target_ts, forecast_type
                                 ORDER BY issued_at DESC, forecast_id DESC) = 1)
JOIN (SELECT site_id, slot_ts AS target_ts, max(event_at) AS changed_at FROM _booking_changes GROUP BY ALL)
     USING (site_id, target_ts)
WHERE issued_at < changed_at
