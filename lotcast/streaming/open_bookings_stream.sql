-- The open bookings per site, slot and department.
-- uses: booking_state_merge
SELECT site_id, slot_ts,
       count(*) FILTER (department = 'internal')::INT AS bk_internal,
       count(*) FILTER (department = 'ortho')::INT AS bk_ortho,
       count(*) FILTER (department = 'pediatric')::INT AS bk_pediatric,
       count(*) FILTER (department = 'ent')::INT AS bk_ent,
       count(*) FILTER (department = 'neurosurgery')::INT AS bk_neurosurgery,
       count(*) FILTER (department = 'derma')::INT AS bk_derma,
       count(*) FILTER (department = 'eye')::INT AS bk_eye,
       count(*) FILTER (department = 'dental')::INT AS bk_dental,
       count(*) FILTER (department = 'psychiatry')::INT AS bk_psychiatry,
       count(*)::INT AS bk_total
FROM booking_state_merge
WHERE status = 'created' AND slot_ts IS NOT NULL
  AND department IN ('internal', 'ortho', 'pediatric', 'ent', 'neurosurgery', 'derma', 'eye', 'dental', 'psychiatry')
GROUP BY ALL
