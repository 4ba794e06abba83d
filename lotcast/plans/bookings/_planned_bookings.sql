-- The bookings that each site can expect per slot under the table booking_rules.
-- uses: slot_calendar, off_day_streaks
WITH slots AS (
    SELECT *, strftime(ts, '%H:%M') AS clock FROM slot_calendar JOIN off_day_streaks USING (site_id, slot_date)
), departments(column_name, patients, has_colds) AS (
    VALUES ('bk_internal', 80, false), ('bk_ortho', 60, false), ('bk_pediatric', 50, true), ('bk_ent', 45, true),
           ('bk_neurosurgery', 35, false), ('bk_derma', 30, false), ('bk_eye', 35, false), ('bk_dental', 30, false),
           ('bk_psychiatry', 20, false)
), own AS (
    SELECT site_id, ts, column_name,
           arg_max(factor, (rule_no, factor)) FILTER (kind = 'time') AS own_time,
           arg_max(factor, (rule_no, factor)) FILTER (kind = 'weekday') AS own_weekday,
           arg_max(factor, (rule_no, factor)) FILTER (kind = 'rush') AS own_rush,
           arg_max(factor, (rule_no, factor)) FILTER (kind = 'season') AS own_season
    FROM slots
    JOIN booking_rules USING (site_id)
    JOIN departments ON coalesce(department = column_name, true)
    -- A value lies in a range if it meets both ends, or one end of a range that wraps around.
    WHERE coalesce(weekday_no >= first_weekday, true)::INT + coalesce(weekday_no <= last_weekday, true)::INT
          + coalesce(first_weekday > last_weekday, false)::INT = 2
      AND coalesce(month_no >= first_month, true)::INT + coalesce(month_no <= last_month, true)::INT
          + coalesce(first_month > last_month, false)::INT = 2
      AND coalesce(clock >= first_time, true)::INT + coalesce(clock <= last_time, true)::INT
          + coalesce(first_time > last_time, false)::INT = 2
      AND coalesce(previous_streak >= first_days_off, true) AND coalesce(previous_streak <= last_days_off, true)
    GROUP BY ALL
), weighted AS (
    SELECT site_id, ts, slot_date, is_holiday, column_name,
           coalesce(own_time, CASE WHEN weekday_no = 5 AND clock BETWEEN '09:00' AND '10:30' THEN 0.5
                                   WHEN weekday_no = 5 AND clock BETWEEN '11:00' AND '12:30' THEN 0.3
                                   WHEN weekday_no = 5 THEN 0
                                   WHEN clock BETWEEN '09:00' AND '11:00' THEN 0.6
                                   WHEN clock BETWEEN '11:30' AND '12:00' THEN 0.25
                                   WHEN clock BETWEEN '12:30' AND '13:00' THEN 0.1
                                   WHEN clock BETWEEN '13:30' AND '15:00' THEN 0.35
                                   WHEN clock BETWEEN '15:30' AND '17:00' THEN 0.2
                                   WHEN clock BETWEEN '17:30' AND '18:30' THEN 0.1
                                   ELSE 0 END)::DECIMAL(19, 6)
           * coalesce(own_weekday, CASE WHEN weekday_no = 0 THEN 1.15
                                        WHEN weekday_no = 4 AND clock >= '13:30' THEN 0.85
                                        ELSE 1 END)::DECIMAL(8, 6)
           * if(is_off = 1, 0, coalesce(own_rush, rush_factor))::DECIMAL(8, 6) AS weight,
           coalesce(own_season, if(has_colds AND month_no IN (3, 4, 5, 9, 10, 11), 1.3, 1))::DECIMAL(8, 6) AS season,
           trunc(patients * weight * season)::INT AS booked
    FROM slots
    CROSS JOIN departments
    LEFT JOIN own USING (site_id, ts, column_name)
)
SELECT site_id, ts, slot_date, is_holiday, weight::DOUBLE AS final_weight,
       max(booked) FILTER (column_name = 'bk_internal') AS bk_internal,
       max(booked) FILTER (column_name = 'bk_ortho') AS bk_ortho,
       max(booked) FILTER (column_name = 'bk_pediatric') AS bk_pediatric,
       max(booked) FILTER (column_name = 'bk_ent') AS bk_ent,
       max(booked) FILTER (column_name = 'bk_neurosurgery') AS bk_neurosurgery,
       max(booked) FILTER (column_name = 'bk_derma') AS bk_derma,
       max(booked) FILTER (column_name = 'bk_eye') AS bk_eye,
       max(booked) FILTER (column_name = 'bk_dental') AS bk_dental,
       max(booked) FILTER (column_name = 'bk_psychiatry') AS bk_psychiatry,
       sum(booked)::INT AS bk_total
FROM weighted
GROUP BY site_id, ts, slot_date, is_holiday, weight
