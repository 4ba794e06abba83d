"""Public holidays, and each site's calendar of days and slots."""
