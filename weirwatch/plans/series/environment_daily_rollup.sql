SELECT day, type_id,
    CASE grouping(environment_id, gateway_id) WHEN 0 THEN 'gateway' WHEN 1 THEN 'environment' ELSE 'fleet' END AS level,
    environment_id, gateway_id, count(*) AS readings, count(DISTINCT sensor_id) AS sensor_count,
    min(value) AS min_value, max(value) AS max_value, avg(value) AS mean_value, median(value) AS median_value
FROM (SELECT *, gathered_at::DATE AS day FROM series WHERE type_id IS NOT NULL AND gateway_id IS NOT NULL)
GROUP BY day, type_id, ROLLUP (environment_id, gateway_id)
