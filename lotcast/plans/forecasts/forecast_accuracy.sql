-- Ten accuracy measures of the stored forecasts per site and horizon.
-- uses: _slots
WITH pairs AS (
    SELECT f.site_id, forecast_type, parked AS y, predicted AS p, abs(parked - predicted) AS e,
           if(forecast_type = 'mid', 18, 21) AS k
    FROM stored_forecasts f
    JOIN _slots s ON s.site_id = f.site_id AND s.ts = f.target_ts
    WHERE predicted IS NOT NULL
)
SELECT site_id, forecast_type, count(*) AS pair_count,
       CASE WHEN min(y) < max(y) THEN 1 - sum(e * e) / (var_pop(y) * count(*)) END AS r2,
       CASE WHEN pair_count - k - 1 > 0 THEN 1 - (1 - r2) * (pair_count - 1) / (pair_count - k - 1) END AS adj_r2,
       avg(e) AS mae,
       median(e) AS medae,
       sqrt(avg(e * e)) AS rmse,
       sqrt(avg(pow(ln(1 + y) - ln(1 + greatest(p, 0)), 2))) AS rmsle,
       avg(200 * e / (abs(y) + abs(p) + 1e-10)) AS smape,
       avg(p - y) AS bias,
       max(e) AS max_error,
       100 * avg((e <= 20)::INT) AS within_20
FROM pairs
GROUP BY site_id, forecast_type, k
