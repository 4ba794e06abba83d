-- Every delivered air reading whose hour code is usable, with its time.
SELECT *
FROM (SELECT *, try_strptime(left(time_code, 8), '%Y%m%d') + to_hours(try_cast(time_code[9:10] AS INT)) AS ts
      FROM air_readings
      WHERE regexp_full_match(time_code, '[0-9]{10}(\.0)?'))
WHERE ts IS NOT NULL
