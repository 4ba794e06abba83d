-- The labelled slots within operating hours.
-- uses: _slots
SELECT * FROM _slots WHERE is_holiday = 1 OR isodow(ts) = 7 OR hour(ts) BETWEEN 8 AND if(isodow(ts) = 6, 12, 18)
