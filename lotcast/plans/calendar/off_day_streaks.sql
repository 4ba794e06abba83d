-- Consecutive days off and the rush after them.
-- uses: _site_days
WITH days AS (
    SELECT site_id, slot_date, (is_holiday = 1 OR weekday_no = 6)::INT AS is_off,
           sum(1 - is_off) OVER (PARTITION BY site_id ORDER BY slot_date) AS working_days
    FROM _site_days
), streaks AS (
    SELECT site_id, slot_date, is_off,
           sum(is_off) OVER (PARTITION BY site_id, working_days ORDER BY slot_date)::INT AS off_streak
    FROM days
)
SELECT *,
       lag(off_streak, 1, 0) OVER (PARTITION BY site_id ORDER BY slot_date) AS previous_streak,
       if(is_off = 1, 0, [1, 1.2, 1.5, 2, 3][least(previous_streak, 4) + 1])::DOUBLE AS rush_factor
FROM streaks
