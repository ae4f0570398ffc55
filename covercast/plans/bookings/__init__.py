"""Map bookings from both source systems to air store IDs and compare them with actual visitors."""
