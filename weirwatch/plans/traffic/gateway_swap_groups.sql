WITH RECURSIVE links AS (
    SELECT gateway_id, id AS sensor_id FROM sensors WHERE gateway_id IS NOT NULL
    UNION SELECT gateway_id, sensor_id FROM typed_entries
), reach(gateway_id, other) AS (
    SELECT gateway_id, gateway_id FROM links
    UNION
    SELECT r.gateway_id, b.gateway_id FROM reach r JOIN links a ON a.gateway_id = r.other JOIN links b USING (sensor_id)
)
SELECT r.gateway_id, min(other) AS group_id, count(DISTINCT other) AS group_gateways,
    count(DISTINCT l.sensor_id) AS group_sensors
FROM reach r JOIN links l ON l.gateway_id = r.other GROUP BY r.gateway_id
