-- The labelled feature rows, with expected bookings in place of delivered ones.
-- uses: _expected_records as _newest_records, feature_table_build
SELECT * FROM feature_table_build
