-- The first and last ten slots of each site.
-- uses: _slots
SELECT site_id, 'head' AS series_end, row_number() OVER (PARTITION BY site_id ORDER BY ts)::INT AS rank_no,
       ts, bk_total, temp_c, parked
FROM _slots
QUALIFY rank_no <= 10
UNION ALL
SELECT site_id, 'tail', row_number() OVER (PARTITION BY site_id ORDER BY ts DESC)::INT AS rank_no,
       ts, bk_total, temp_c, parked
FROM _slots
QUALIFY rank_no <= 10
