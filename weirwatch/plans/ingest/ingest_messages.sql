WITH stored(table_name, created_at, owner) AS (
    SELECT 'gateways', created_at, id FROM gateways_after
    UNION ALL SELECT 'sensors', created_at, gateway_id FROM sensors_after
    UNION ALL SELECT 'sensor_data', created_at, sensor_id FROM sensor_data
    UNION ALL SELECT 'sensor_data', created_at, sensor_id FROM publications
    UNION ALL SELECT 'gateway_logs', created_at, gateway_id FROM gateway_logs
    UNION ALL SELECT 'gateway_logs', created_at, gateway_id FROM new_logs
    UNION ALL SELECT 'rejects', received_at, NULL FROM checked WHERE reason IS NOT NULL AND NOT translated
)
SELECT table_name, created_at::DATE AS day, count(*) AS row_count, count(DISTINCT owner) AS owners
FROM stored GROUP BY ALL
