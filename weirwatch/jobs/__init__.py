"""Batch jobs that modify a store. Each is idempotent and publishes its changes in a single commit."""
