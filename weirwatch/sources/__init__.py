"""Data sources and sinks: Parquet folders, a database, a message broker and CSV reports."""
