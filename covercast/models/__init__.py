"""Regression models with a common interface for training and scoring on Spark."""
