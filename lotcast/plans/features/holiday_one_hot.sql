-- Holiday names as 0/1 flags over the training rows' vocabulary.
-- uses: _slots, ordered_split
WITH split AS (
    SELECT site_id, ts, slot_split = 'train' AS is_train, coalesce(holiday_name, '') AS own_name
    FROM _slots
    JOIN ordered_split USING (site_id, ts)
)
SELECT site_id, ts, is_train,
       list_transform(vocabulary, lambda known: (known = own_name)::INT) AS holiday_flags,
       own_name <> '' AND NOT list_contains(vocabulary, own_name) AS is_unseen
FROM (SELECT *,
             (SELECT coalesce(list_sort(list(DISTINCT own_name)), []) FROM split WHERE is_train AND own_name <> '')
                 AS vocabulary
      FROM split)
