"""Input validation and reconciliation of stores, categories and request ids."""
