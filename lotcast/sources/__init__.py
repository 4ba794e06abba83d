"""Data sources and sinks: input tables, landing directories, published tables and CSV exports."""
