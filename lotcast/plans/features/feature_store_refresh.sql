-- In however many loads the input came, the store holds the feature rows of all of it.
-- uses: feature_table_build
SELECT * FROM feature_table_build
