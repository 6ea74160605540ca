"""Queries that find faulty sensors and gateways."""
