WITH gone_environments AS (
    SELECT id FROM environments WHERE id IN (SELECT environment_id FROM removal_requests)
), gone_gateways AS (
    SELECT id, id IN (SELECT gateway_id FROM removal_requests) AS named FROM gateways
    WHERE id IN (SELECT gateway_id FROM removal_requests) OR environment_id IN (SELECT id FROM gone_environments)
), gone_sensors AS (
    SELECT id, id IN (SELECT sensor_id FROM removal_requests) AS named FROM sensors
    WHERE id IN (SELECT sensor_id FROM removal_requests) OR gateway_id IN (SELECT id FROM gone_gateways)
)
SELECT 'environments' AS table_name, id::VARCHAR AS row_id, 'requested' AS cause FROM gone_environments
UNION ALL SELECT 'gateways', id, if(named, 'requested', 'cascade') FROM gone_gateways
UNION ALL SELECT 'sensors', id, if(named, 'requested', 'cascade') FROM gone_sensors
UNION ALL SELECT 'gateway_logs', id::VARCHAR, 'cascade' FROM gateway_logs
    WHERE gateway_id IN (SELECT id FROM gone_gateways)
UNION ALL SELECT 'sensor_data', id::VARCHAR, 'cascade' FROM sensor_data WHERE sensor_id IN (SELECT id FROM gone_sensors)
UNION ALL SELECT 'alert_rules', id::VARCHAR, 'cascade' FROM alert_rules WHERE sensor_id IN (SELECT id FROM gone_sensors)
