-- Each station's latest real value and grade per pollutant.
-- uses: _timed_air
SELECT *,
       len(list_filter(if(measure_name = 'pm10', [30, 80, 150], [15, 35, 75]), lambda bound: measured > bound))::INT
           AS grade
FROM (SELECT station_id, unnest(['pm10', 'pm25']) AS measure_name, reading_id, ts, unnest([pm10, pm25]) AS measured
      FROM _timed_air)
WHERE measured NOT IN (-999, -99, -1)
QUALIFY row_number() OVER (PARTITION BY station_id, measure_name ORDER BY ts DESC, reading_id DESC) = 1
