"""Feature tables and training samples."""
