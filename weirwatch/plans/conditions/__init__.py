"""Queries for the latest readings and current conditions."""
