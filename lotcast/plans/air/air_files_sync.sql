-- The timed lines of all landed air files, once for each of the sites' districts that their station's name contains.
WITH files AS (
    SELECT file_path, regexp_split_to_array(regexp_replace(try(decode(file_bytes)), '^\x{FEFF}', ''), '\r?\n') AS lines
    FROM landed_files
    WHERE file_path LIKE 'air/%.csv' AND NOT regexp_matches(file_path, '/~\$[^/]*$')
), lines AS (
    SELECT file_path, line_no,
           [if(field LIKE '"%"', replace(field[2:-2], '""', '"'), field)
            FOR field IN regexp_extract_all(line || ',', '("(?:[^"]|"")*"|[^,]*),', 1)] AS fields
    FROM (SELECT file_path, unnest(lines) AS line, generate_subscripts(lines, 1) AS line_no FROM files)
), headers AS (
    SELECT file_path,
           [CASE WHEN regexp_matches(name, '측정일시|DATE') THEN 'time'
                 WHEN regexp_matches(name, '측정소명|STATION') THEN 'station'
                 WHEN contains(name, 'PM10') THEN 'pm10'
                 WHEN regexp_matches(name, 'PM2\.?5') THEN 'pm25' END
            FOR name IN [upper(replace(field, ' ', '')) FOR field IN fields]] AS roles
    FROM lines
    WHERE line_no = 1
), readings AS (
    SELECT file_path, fields[list_position(roles, 'station')] AS station_name,
           regexp_extract(fields[list_position(roles, 'time')], '^([0-9]{10})(\.0)?$', 1) AS code,
           try_strptime(code[:8], '%Y%m%d') + try_cast(code[9:] AS INT) * INTERVAL 1 HOUR AS ts,
           try_cast(fields[list_position(roles, 'pm10')] AS DOUBLE) AS pm10,
           try_cast(fields[list_position(roles, 'pm25')] AS DOUBLE) AS pm25
    FROM lines JOIN headers USING (file_path)
    WHERE line_no > 1
)
SELECT district, station_name, ts, if(isfinite(pm10), pm10, NULL) AS pm10, if(isfinite(pm25), pm25, NULL) AS pm25,
       file_path
FROM readings
JOIN (SELECT DISTINCT district FROM sites WHERE district != '') ON contains(station_name, district)
WHERE ts IS NOT NULL AND code[:4] != '0000'
