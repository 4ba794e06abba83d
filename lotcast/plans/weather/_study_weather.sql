-- Every delivered weather reading of the study periods.
SELECT *
FROM weather_readings
WHERE ts::DATE BETWEEN '2015-01-01' AND '2019-12-31' OR ts::DATE BETWEEN '2023-06-01' AND '2025-10-31'
