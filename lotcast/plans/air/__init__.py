"""Air-quality jobs that turn landed files and hourly readings into a graded half-hourly series."""
