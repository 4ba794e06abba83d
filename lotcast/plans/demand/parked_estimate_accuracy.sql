-- The estimate against the gate counts, in dry and wet slots.
-- uses: _demand_rules
SELECT site_id, rainfall_mm > 0 AS is_wet, count(*) AS slot_count, avg(miss) AS bias, avg(abs(miss)) AS mae,
       sqrt(avg(pow(miss, 2))) AS rmse, max(abs(miss)) AS max_error, 100 * avg((abs(miss) <= 20)::INT) AS within_20
FROM (SELECT *, estimate - parked AS miss FROM _demand_rules)
GROUP BY ALL
