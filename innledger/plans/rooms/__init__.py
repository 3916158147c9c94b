"""Room availability, double bookings and occupancy."""
