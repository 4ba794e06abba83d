"""Weather pipelines that turn landed files and hourly readings into a gap-free half-hourly series."""
