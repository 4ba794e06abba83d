-- Each site's days within the study periods.
-- uses: holiday_table
SELECT site_id, slot_date, (isodow(slot_date) - 1)::INT AS weekday_no,
       coalesce(holiday_name, '') AS holiday_name, coalesce(is_holiday, 0) AS is_holiday
FROM (SELECT site_id, unnest(generate_series(first_day, last_day, INTERVAL 1 DAY))::DATE AS slot_date FROM sites)
LEFT JOIN holiday_table ON holiday_date = slot_date
WHERE slot_date BETWEEN '2015-01-01' AND '2019-12-31' OR slot_date BETWEEN '2023-06-01' AND '2025-10-31'
