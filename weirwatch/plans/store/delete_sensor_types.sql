WITH retired AS (SELECT id FROM sensor_types WHERE id IN (SELECT type_id FROM removal_requests))
SELECT 'sensor_types' AS table_name, id::VARCHAR AS row_id, id AS type_id, 'deleted' AS action FROM retired
UNION ALL SELECT 'sensors', id, type_id, 'type_cleared' FROM sensors WHERE type_id IN (SELECT id FROM retired)
UNION ALL SELECT 'alert_rules', id::VARCHAR, type_id, 'deleted' FROM alert_rules
    WHERE type_id IN (SELECT id FROM retired)
