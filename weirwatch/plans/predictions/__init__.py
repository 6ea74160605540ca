"""Queries that fit models to the readings."""
