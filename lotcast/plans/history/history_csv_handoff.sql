-- What the CSV files hold: the labelled slots, with an empty holiday name as null.
-- uses: _slots
SELECT * REPLACE (nullif(holiday_name, '') AS holiday_name) FROM _slots
