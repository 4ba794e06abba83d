-- Each site's rows split in time order, for all slots and for operating ones.
-- uses: _slots, _operating_slots
SELECT site_id, ts, row_number() OVER series AS row_no,
       if(row_no <= 0.8 * count(*) OVER (PARTITION BY site_id), 'train', 'test') AS slot_split, mid_split
FROM _slots
LEFT JOIN (SELECT site_id, ts,
                  if(row_number() OVER (PARTITION BY site_id ORDER BY ts) <= 0.8 * count(*) OVER (PARTITION BY site_id),
                     'train', 'test') AS mid_split
           FROM _operating_slots) USING (site_id, ts)
WINDOW series AS (PARTITION BY site_id ORDER BY ts)
