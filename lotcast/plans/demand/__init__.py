"""Rule-based estimates of parked vehicles from bookings, weather and the calendar."""
