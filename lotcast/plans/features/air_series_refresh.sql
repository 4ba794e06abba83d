-- However the readings were cut into loads, the store holds the series of all of them.
-- uses: air_half_hourly
SELECT * FROM air_half_hourly
