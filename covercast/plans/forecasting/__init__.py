"""Training, evaluating and running the forecast models."""
