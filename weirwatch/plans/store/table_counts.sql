SELECT table_name, row_count FROM core_counts
