-- Blanks and statistics of the delivered weather readings.
-- uses: _weather_values
SELECT station_id, measure_name,
       count(*) AS row_count,
       count(*) - count(measured) AS null_count,
       count(measured) AS value_count,
       avg(measured) AS mean_value,
       stddev_samp(measured) AS std_value,
       min(measured) AS min_value,
       quantile_cont(measured, 0.25) AS q1,
       quantile_cont(measured, 0.5) AS q2,
       quantile_cont(measured, 0.75) AS q3,
       max(measured) AS max_value
FROM _weather_values
GROUP BY ALL
