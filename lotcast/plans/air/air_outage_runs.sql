-- Unbroken runs of missing air readings.
-- uses: _hourly_air
WITH counted AS (
    SELECT *,
           count(usable) OVER (PARTITION BY station_id, measure_name ORDER BY ts) AS known_so_far,
           count(usable) OVER (PARTITION BY station_id, measure_name) AS known_in_all
    FROM (SELECT *, CASE WHEN measured NOT IN (-999, -99, -1) THEN measured END AS usable FROM _hourly_air)
)
SELECT station_id, measure_name, min(ts) AS first_ts, max(ts) AS last_ts, count(*) AS reading_count,
       CASE WHEN known_in_all = 0 THEN 'whole'
            WHEN known_so_far = 0 THEN 'leading'
            WHEN known_so_far = known_in_all THEN 'trailing'
            ELSE 'inner' END AS gap_kind
FROM counted
WHERE usable IS NULL
GROUP BY station_id, measure_name, known_so_far, known_in_all
