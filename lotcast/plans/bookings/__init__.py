"""Patient bookings: calendar-based estimates, delivered per-slot counts and the booking-level change feed."""
