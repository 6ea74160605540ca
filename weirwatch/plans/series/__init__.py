"""Queries that clean, reshape and summarize the readings."""
