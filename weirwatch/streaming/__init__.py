"""Structured Streaming jobs. Each job resumes from a checkpoint kept in its target store."""
