"""Queries that ingest raw messages into the store."""
