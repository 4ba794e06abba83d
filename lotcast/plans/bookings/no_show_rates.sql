-- Bookings by state, and the no-show rate, per site and department.
-- uses: booking_state_merge
SELECT site_id, coalesce(department, '') AS department,
       count(*) FILTER (status = 'created') AS open_count,
       count(*) FILTER (status IN ('cancelled', 'force_cancelled')) AS cancelled_count,
       count(*) FILTER (status = 'completed') AS completed_count,
       count(*) FILTER (status = 'no_show') AS no_show_count,
       no_show_count / nullif(completed_count + no_show_count, 0) AS no_show_rate
FROM booking_state_merge
GROUP BY 1, 2
