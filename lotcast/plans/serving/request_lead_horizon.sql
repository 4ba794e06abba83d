-- The horizon that each request's lead time calls for.
SELECT request_id,
       CASE WHEN strftime(parsed, '%Y-%m-%d %H:%M') = target_datetime THEN parsed END AS target_ts,
       date_diff('microsecond', received_at, target_ts) // 1000000 AS lead_seconds,
       CASE WHEN target_ts IS NULL THEN 'unknown'
            WHEN lead_seconds < 0 THEN 'past'
            WHEN lead_seconds <= 6 * 3600 THEN 'vshort'
            WHEN lead_seconds <= 3 * 86400 THEN 'short'
            WHEN lead_seconds <= 10 * 86400 THEN 'mid'
            ELSE 'too_far' END AS due_type,
       coalesce(due_type IN ('vshort', 'short', 'mid') AND due_type = forecast_type, false) AS is_match
FROM (SELECT DISTINCT *, try_strptime(target_datetime, '%Y-%m-%d %H:%M') AS parsed FROM forecast_requests)
