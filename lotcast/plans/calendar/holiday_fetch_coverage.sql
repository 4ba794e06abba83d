-- Whether each month of the study periods has a usable holiday answer.
-- uses: _good_fetches
SELECT month_start,
       count(p.fetch_id) AS fetch_count,
       count(g.fetch_id) AS good_count,
       arg_min(total_count, g.fetch_id)::INT AS entry_count,
       CASE WHEN fetch_count = 0 THEN 'not_fetched'
            WHEN good_count = 0 THEN 'failed'
            WHEN entry_count = 0 THEN 'empty'
            ELSE 'ok' END AS status
FROM (SELECT unnest(generate_series(DATE '2015-01-01', DATE '2025-10-01', INTERVAL 1 MONTH))::DATE AS month_start)
LEFT JOIN holiday_payloads p ON date_trunc('month', asked_month) = month_start
LEFT JOIN _good_fetches g ON g.fetch_id = p.fetch_id
WHERE month_start NOT BETWEEN '2020-01-01' AND '2023-05-31'
GROUP BY month_start
