"""Queries that analyze raw message traffic and derive fleet information from it."""
