-- The labelled slots summed up per site and year.
-- uses: _slots
SELECT site_id, year(ts)::INT AS year_no, count(*) AS row_count, count(DISTINCT ts::DATE) AS day_count,
       min(ts) AS first_ts, max(ts) AS last_ts, sum(parked)::BIGINT AS parked_sum
FROM _slots
GROUP BY ALL
