-- Error codes, gaps and statistics of the delivered air readings.
-- uses: _timed_air
SELECT station_id, measure_name,
       count(*) AS row_count,
       count(measured) - count(usable) AS error_count,
       count(*) - count(usable) AS missing_count,
       count(usable) AS value_count,
       avg(usable) AS mean_value,
       stddev_samp(usable) AS std_value,
       min(usable) AS min_value,
       quantile_cont(usable, 0.25) AS q1,
       quantile_cont(usable, 0.5) AS q2,
       quantile_cont(usable, 0.75) AS q3,
       max(usable) AS max_value
FROM (SELECT *, CASE WHEN measured NOT IN (-999, -99, -1) THEN measured END AS usable
      FROM (SELECT station_id, unnest(['pm10', 'pm25']) AS measure_name, unnest([pm10, pm25]) AS measured
            FROM _timed_air))
GROUP BY ALL
