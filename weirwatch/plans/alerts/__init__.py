"""Queries that evaluate alert rules against current or historical data."""
