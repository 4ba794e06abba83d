-- Each scenario's patients by operating slot and department.
WITH slots AS (
    SELECT scenario_id, clock,
           patients * CASE WHEN clock BETWEEN '09:00' AND '11:00' THEN 0.1
                           WHEN clock BETWEEN '13:30' AND '15:30' THEN 0.06
                           WHEN clock BETWEEN '16:00' AND '17:30' THEN 0.025
                           ELSE 0.02 END AS in_slot
    FROM (SELECT *, TIME '00:00' + to_minutes(30 * unnest(range(48))) AS clock FROM what_if_scenarios)
    WHERE is_holiday = 1 OR weekday_no = 6 OR hour(clock) BETWEEN 8 AND if(weekday_no = 5, 12, 18)
)
SELECT scenario_id, hour(clock)::INT AS hour_no, minute(clock)::INT AS minute_no,
       trunc(in_slot * 0.25)::INT AS bk_internal,
       trunc(in_slot * 0.15)::INT AS bk_ortho,
       trunc(in_slot * 0.15)::INT AS bk_pediatric,
       trunc(in_slot * 0.12)::INT AS bk_ent,
       trunc(in_slot * 0.08)::INT AS bk_neurosurgery,
       trunc(in_slot * 0.08)::INT AS bk_derma,
       trunc(in_slot * 0.08)::INT AS bk_eye,
       trunc(in_slot * 0.05)::INT AS bk_dental,
       trunc(in_slot * 0.04)::INT AS bk_psychiatry,
       trunc(in_slot)::INT AS bk_total
FROM slots
