"""Incremental table maintenance: merging corrections, new loads and new forecasts."""
