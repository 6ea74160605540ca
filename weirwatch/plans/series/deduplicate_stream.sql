SELECT id, sensor_id, value AS data, gathered_at, created_at FROM publications
QUALIFY id = min(id) OVER (PARTITION BY sensor_id, gathered_at, value)
