"""Random forests that predict parked vehicle counts: one model per horizon across all sites, or one per site."""
