SELECT id, sensor_id, value AS data, gathered_at, created_at FROM publications
