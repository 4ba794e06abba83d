-- Each site's half hours with their time fields, holidays and operating hours.
-- uses: _site_days
SELECT site_id, ts, slot_date, if(year(ts) < 2020, 1, 2) AS period_no, month(ts)::INT AS month_no, weekday_no,
       hour(ts)::INT AS hour_no, minute(ts)::INT AS minute_no, hour(ts) + minute(ts) / 60 AS hour_fraction,
       holiday_name, is_holiday,
       is_holiday = 1 OR weekday_no = 6 OR hour(ts) BETWEEN 8 AND if(weekday_no = 5, 12, 18) AS is_operating
FROM (SELECT *, slot_date + to_minutes(30 * unnest(range(48))) AS ts FROM _site_days)
