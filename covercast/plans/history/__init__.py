"""Exploring, cleaning, ordering and splitting the history of daily visitor counts."""
