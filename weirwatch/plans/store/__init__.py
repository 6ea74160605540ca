"""Queries that set up, validate, migrate and prune a store."""
