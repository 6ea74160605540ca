SELECT sensor_id, id AS reading_id, value, gathered_at, created_at, count(*) OVER (PARTITION BY sensor_id) AS readings
FROM publications
QUALIFY row_number() OVER (PARTITION BY sensor_id ORDER BY created_at DESC, id DESC) = 1
