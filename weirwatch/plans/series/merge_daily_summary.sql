SELECT sensor_id, gathered_at::DATE AS day, count(*) AS readings, count(value) AS valued,
    min(value) AS min_value, max(value) AS max_value, avg(value) AS mean_value,
    CASE WHEN bool_and(is_new) THEN 'inserted' WHEN bool_or(is_new) THEN 'updated' ELSE 'kept' END AS change
FROM (
    SELECT sensor_id, gathered_at, value, false AS is_new FROM readings
    UNION ALL SELECT sensor_id, gathered_at, value, true FROM publications
)
WHERE sensor_id IS NOT NULL AND gathered_at IS NOT NULL GROUP BY ALL
