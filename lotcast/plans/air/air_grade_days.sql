-- Half hours per grade for each station, day and pollutant.
-- uses: air_half_hourly
SELECT station_id, ts::DATE AS slot_date, measure_name,
       count(*) FILTER (grade = 0) AS grade0_slots,
       count(*) FILTER (grade = 1) AS grade1_slots,
       count(*) FILTER (grade = 2) AS grade2_slots,
       count(*) FILTER (grade = 3) AS grade3_slots,
       max(grade) AS worst_grade,
       max(measured) AS peak_value
FROM (SELECT station_id, ts, unnest(['pm10', 'pm25']) AS measure_name, unnest([pm10, pm25]) AS measured,
             unnest([pm10_grade, pm25_grade]) AS grade
      FROM air_half_hourly)
WHERE grade IS NOT NULL
GROUP BY ALL
