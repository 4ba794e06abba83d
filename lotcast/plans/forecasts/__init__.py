"""Chart, accuracy and refresh jobs for the forecast store."""
