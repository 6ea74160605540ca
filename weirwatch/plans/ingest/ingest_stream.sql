SELECT 'gateway' AS kind, id, name, NULL::VARCHAR AS gateway_id, NULL::BIGINT AS type_id, created_at,
    (SELECT count(*) FROM gateway_logs l WHERE l.gateway_id = g.id)
        + (SELECT count(*) FROM new_logs l WHERE l.gateway_id = g.id) AS fact_rows
FROM gateways_after g
UNION ALL
SELECT 'sensor', id, name, gateway_id, type_id, created_at,
    (SELECT count(*) FROM sensor_data r WHERE r.sensor_id = s.id)
        + (SELECT count(*) FROM publications r WHERE r.sensor_id = s.id)
FROM sensors_after s
