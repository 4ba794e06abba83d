"""The feature table and its training views for each forecast horizon."""
