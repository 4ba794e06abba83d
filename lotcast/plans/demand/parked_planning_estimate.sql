-- The parked vehicles by the planners' factors, at both ends and in the middle of their ranges.
-- uses: _slots
WITH conditions AS (
    SELECT *,
           sum(rainfall_mm::DECIMAL(20, 4)) OVER whole_day >= 2 * 15 OR max(snowfall_cm) OVER whole_day >= 5
               AS is_wet_day,
           is_holiday = 0 AND isodow(ts) < 7 AND hour(ts) BETWEEN 8 AND if(isodow(ts) = 6, 13, 19) AS is_day_shift,
           if(ts::TIME BETWEEN '17:30' AND '18:30', 20, 0) AS evening_cars
    FROM _slots
    WINDOW whole_day AS (PARTITION BY site_id, ts::DATE)
), entered AS (
    SELECT *,
           lead(trunc(bk_total * (0.60 + 0.05 * step) * if(is_wet_day, 1.2, 1.0)
                      * if(pm10 > 150 OR pm25 > 75, 0.95, 1.0))::INT, 1, 0)
               OVER (PARTITION BY site_id, step ORDER BY ts) AS entering
    FROM (SELECT *, unnest([0, 1, 2]) AS step FROM conditions)
), parts AS (
    SELECT *,
           trunc(entering + 0.9 * lag(entering, 1, 0) OVER series + 0.6 * lag(entering, 2, 0) OVER series
                 + 0.2 * lag(entering, 3, 0) OVER series)::INT AS patient_cars,
           if(is_day_shift, 40, 20) + 5 * step AS staff_cars,
           15 + 5 * step AS emergency_cars,
           patient_cars + staff_cars + emergency_cars + evening_cars AS estimate
    FROM entered
    WINDOW series AS (PARTITION BY site_id, step ORDER BY ts)
)
SELECT site_id, ts, is_wet_day, patient_cars, staff_cars, emergency_cars, evening_cars,
       min(estimate) OVER slot AS low_estimate, estimate, max(estimate) OVER slot AS high_estimate,
       estimate >= 200 AS is_full
FROM parts
WINDOW slot AS (PARTITION BY site_id, ts)
QUALIFY step = 1
