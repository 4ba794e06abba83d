-- Booking counts smoothed over two consecutive records.
-- uses: _newest_records
SELECT site_id, ts,
       coalesce(trunc(avg(bk_internal) OVER pair), 0)::INT AS bk_internal,
       coalesce(trunc(avg(bk_ortho) OVER pair), 0)::INT AS bk_ortho,
       coalesce(trunc(avg(bk_pediatric) OVER pair), 0)::INT AS bk_pediatric,
       coalesce(trunc(avg(bk_ent) OVER pair), 0)::INT AS bk_ent,
       coalesce(trunc(avg(bk_neurosurgery) OVER pair), 0)::INT AS bk_neurosurgery,
       coalesce(trunc(avg(bk_derma) OVER pair), 0)::INT AS bk_derma,
       coalesce(trunc(avg(bk_eye) OVER pair), 0)::INT AS bk_eye,
       coalesce(trunc(avg(bk_dental) OVER pair), 0)::INT AS bk_dental,
       coalesce(trunc(avg(bk_psychiatry) OVER pair), 0)::INT AS bk_psychiatry,
       coalesce(trunc(avg(bk_total) OVER pair), 0)::INT AS bk_total
FROM _newest_records
WINDOW pair AS (PARTITION BY site_id ORDER BY ts ROWS 1 PRECEDING)
