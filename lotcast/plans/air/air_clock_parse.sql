-- Each reading's verdict on its hour code, and the time of a usable one.
SELECT reading_id, station_id, time_code,
       CASE WHEN time_code IS NULL OR time_code = '' THEN 'missing'
            WHEN NOT regexp_full_match(time_code, '[0-9]{10}(\.0)?') THEN 'bad_format'
            WHEN midnight IS NULL THEN 'bad_date'
            ELSE 'ok' END AS verdict,
       CASE WHEN verdict = 'ok' THEN midnight + to_hours(try_cast(time_code[9:10] AS INT)) END AS ts
FROM (SELECT DISTINCT reading_id, station_id, time_code, try_strptime(left(time_code, 8), '%Y%m%d') AS midnight
      FROM air_readings)
