"""Forecast review jobs. Only rows with a well-formed id and a finite value are analysed."""
