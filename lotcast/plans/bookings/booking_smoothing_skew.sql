-- How far the plain department sum is from the smoothed total.
-- uses: _newest_records, booking_rolling_mean
SELECT site_id, hour(ts)::INT AS hour_no, count(*) AS slot_count,
       avg(gap) AS mean_gap, avg(abs(gap)) AS mean_abs_gap, max(abs(gap))::BIGINT AS max_abs_gap
FROM (SELECT site_id, ts,
             list_sum([0, r.bk_internal, r.bk_ortho, r.bk_pediatric, r.bk_ent, r.bk_neurosurgery,
                       r.bk_derma, r.bk_eye, r.bk_dental, r.bk_psychiatry]) - smoothed.bk_total AS gap
      FROM _newest_records r
      JOIN booking_rolling_mean smoothed USING (site_id, ts))
GROUP BY ALL
