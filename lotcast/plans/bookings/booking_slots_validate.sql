-- The verdict on each delivered booking record.
SELECT record_id, site_id, ts,
       CASE WHEN ts IS NULL THEN 'no_time'
            WHEN ts <> time_bucket(INTERVAL 30 MINUTE, ts) THEN 'off_grid'
            WHEN record_id < max(record_id) OVER (PARTITION BY site_id, ts) THEN 'superseded'
            WHEN list_count(counts) < 9 OR bk_total IS NULL THEN 'missing_count'
            WHEN list_min(counts) < 0 OR bk_total < 0 THEN 'negative_count'
            WHEN list_sum(counts) <> bk_total THEN 'wrong_total'
            ELSE 'ok' END AS verdict
FROM (SELECT DISTINCT record_id, site_id, ts, bk_total,
             [bk_internal, bk_ortho, bk_pediatric, bk_ent, bk_neurosurgery, bk_derma, bk_eye, bk_dental, bk_psychiatry]
                 AS counts
      FROM booking_slots)
