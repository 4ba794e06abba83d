-- Every step from bookings to the estimate of parked vehicles.
-- uses: _slots
WITH patients AS (
    SELECT *,
           coalesce(rainfall_mm > 2 OR pm10 > 80 OR temp_c < 0, false) AS is_unpleasant,
           pm10 > 150 OR pm25 > 75 AS is_restricted,
           CASE WHEN is_holiday = 1 OR isodow(ts) = 7 THEN 'off' WHEN isodow(ts) = 6 THEN 'saturday' ELSE 'weekday' END
               AS day_kind,
           if(rainfall_mm > 5 OR snowfall_cm > 2 OR wind_speed > 10 OR pm25 > 75, 0.275, 0.075) AS no_show_rate,
           trunc(bk_total * (1 - no_show_rate))::INT AS attended,
           CASE WHEN ts::TIME < '09:00' OR ts::TIME > '18:00' OR is_holiday = 1 THEN 0
                WHEN is_unpleasant THEN 4
                ELSE 14 END AS walk_ins,
           attended + walk_ins AS visits
    FROM _slots
), vehicles AS (
    SELECT *,
           least(0.85, CASE WHEN rainfall_mm > 5 THEN 0.65 WHEN rainfall_mm > 0 THEN 0.45 ELSE 0.25 END
                       + if(snowfall_cm > 1, 0.10, 0) + if(temp_c < -5 OR temp_c > 32, 0.15, 0)
                       + if(wind_speed > 10, 0.05, 0) + if(temp_c >= 25 AND humidity >= 80, 0.05, 0)
                       + if(pm10 > 80 OR pm25 > 35, 0.05, 0) + if(is_restricted, 0.05, 0)) AS car_share,
           trunc(trunc(visits * car_share) * if(is_restricted, 0.9, 1.0))::INT AS arrivals,
           trunc(2.5 * if(hour(ts) >= 20 OR hour(ts) <= 8, 1.5, 1.0)
                 * CASE WHEN regexp_matches(holiday_name, '설날|추석') THEN 0.7
                        WHEN day_kind <> 'weekday' THEN 1.8
                        ELSE 1.0 END)::INT AS emergency_cars,
           trunc(CASE WHEN ts::TIME BETWEEN '18:00' AND '20:00' THEN if(day_kind = 'weekday', 24, 42)
                      WHEN ts::TIME BETWEEN '10:00' AND '14:00' AND day_kind <> 'weekday' THEN 42
                      ELSE 0 END * if(is_unpleasant, 0.4, 1.0))::INT AS visitor_cars,
           CASE WHEN day_kind = 'off' THEN 10
                WHEN ts::TIME = '08:00' THEN 30
                WHEN ts::TIME = '08:30' THEN 45
                WHEN day_kind = 'weekday' AND ts::TIME BETWEEN '09:00' AND '19:30' THEN 50
                WHEN day_kind = 'weekday' AND ts::TIME = '20:00' THEN 25
                WHEN day_kind = 'saturday' AND ts::TIME BETWEEN '09:00' AND '13:30' THEN 50
                WHEN day_kind = 'saturday' AND ts::TIME = '14:00' THEN 20
                ELSE 10 END AS staff_cars
    FROM patients
), entered AS (
    SELECT *, lead(arrivals, 1, 0) OVER (PARTITION BY site_id ORDER BY ts) AS entering FROM vehicles
)
SELECT *,
       trunc(entering + 0.9 * lag(entering, 1, 0) OVER series + 0.6 * lag(entering, 2, 0) OVER series
             + 0.2 * lag(entering, 3, 0) OVER series)::INT AS staying,
       emergency_cars + visitor_cars + staff_cars AS other_cars,
       staying + other_cars AS demand,
       if(demand <= 180, demand, 180 + (demand - 180) // 2) AS estimate
FROM entered
WINDOW series AS (PARTITION BY site_id ORDER BY ts)
