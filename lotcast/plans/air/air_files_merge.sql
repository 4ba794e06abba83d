-- The raw hourly readings of the sites' districts.
-- uses: air_files_sync
SELECT * EXCLUDE (file_path) FROM air_files_sync
