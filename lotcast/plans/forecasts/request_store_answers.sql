-- Each request with the last forecast that had been issued for its slot and horizon, and whether that was still live.
-- uses: forecast_lifetimes, request_lead_horizon
SELECT request_id, r.site_id, r.target_ts, r.forecast_type, received_at,
       CASE WHEN r.target_ts IS NULL OR (r.forecast_type IN ('vshort', 'short', 'mid')) IS NOT TRUE THEN 'unplaced'
            WHEN issued_at IS NULL THEN 'not_forecast'
            WHEN live_until <= received_at THEN 'withdrawn'
            ELSE 'live' END AS outcome,
       issued_at, if(outcome = 'withdrawn', live_until, NULL) AS withdrawn_at,
       if(outcome = 'live', f.predicted_cars, NULL) AS predicted_cars
FROM (SELECT DISTINCT request_id, site_id, target_ts, forecast_type, received_at
      FROM forecast_requests JOIN request_lead_horizon USING (request_id)) r
LEFT JOIN forecast_lifetimes f
       ON f.site_id = r.site_id AND f.target_ts = r.target_ts AND f.forecast_type = r.forecast_type
      AND issued_at <= received_at
QUALIFY row_number() OVER (PARTITION BY request_id ORDER BY issued_at DESC) = 1
