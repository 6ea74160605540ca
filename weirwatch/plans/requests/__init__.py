"""Queries that handle chat bot requests for subscriptions and alert rules."""
