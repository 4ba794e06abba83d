-- Every stored forecast that was ever live, until the next one or the next change to a booking of its slot.
-- uses: _booking_changes
SELECT f.site_id, target_ts, forecast_type, issued_at, 'stored' AS origin, forecast_id AS origin_id,
       try_cast(trunc(predicted) AS BIGINT) AS predicted_cars, least(replaced_at, changed_at) AS live_until,
       CASE WHEN changed_at < coalesce(replaced_at, 'infinity') THEN 'withdrawn'
            WHEN replaced_at IS NOT NULL THEN 'replaced' END AS ended_by,
       replaced_at
FROM (SELECT *, lead(issued_at) OVER (PARTITION BY site_id, target_ts, forecast_type ORDER BY issued_at) AS replaced_at,
             (SELECT min(event_at)
              FROM _booking_changes c
              WHERE c.site_id = winners.site_id AND slot_ts = target_ts AND event_at > issued_at) AS changed_at
      FROM (SELECT *
            FROM stored_forecasts
            WHERE predicted IS NOT NULL
            QUALIFY row_number() OVER (PARTITION BY site_id, target_ts, forecast_type, issued_at
                                       ORDER BY forecast_id DESC) = 1) winners) f
