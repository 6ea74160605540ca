WITH pointers(table_name, column_name, key_value, parent) AS (
    SELECT 'gateways', 'environment_id', environment_id::VARCHAR, 'environments' FROM gateways
    UNION ALL SELECT 'sensors', 'gateway_id', gateway_id, 'gateways' FROM sensors
    UNION ALL SELECT 'gateway_logs', 'gateway_id', gateway_id, 'gateways' FROM gateway_logs
    UNION ALL SELECT 'sensors', 'type_id', type_id::VARCHAR, 'sensor_types' FROM sensors
    UNION ALL SELECT 'alert_rules', 'type_id', type_id::VARCHAR, 'sensor_types' FROM alert_rules
    UNION ALL SELECT 'sensor_data', 'sensor_id', sensor_id, 'sensors' FROM sensor_data
    UNION ALL SELECT 'alert_rules', 'sensor_id', sensor_id, 'sensors' FROM alert_rules
)
SELECT table_name, column_name, key_value, 'orphan' AS kind, count(*) AS row_count
FROM pointers p
WHERE key_value IS NOT NULL
    AND NOT EXISTS (SELECT 1 FROM core_ids i WHERE i.table_name = p.parent AND i.id = p.key_value)
GROUP BY table_name, column_name, key_value
UNION ALL
SELECT table_name, 'id', id, if(id IS NULL, 'null_key', 'duplicate_key'), count(*)
FROM core_ids GROUP BY table_name, id HAVING id IS NULL OR count(*) > 1
