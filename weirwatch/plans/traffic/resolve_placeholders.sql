SELECT 'gateway' AS kind, id,
    (SELECT max_by(gateway_name, seq) FROM accepted a WHERE a.kind = 'identification' AND a.gateway_id = g.id)
        AS suggested_name,
    NULL::VARCHAR AS driver, NULL::VARCHAR AS gateway_id
FROM gateways g WHERE name = 'temporary_name_' || id
UNION ALL
SELECT 'sensor', id,
    (SELECT last(e.name ORDER BY seq, position) FROM device_entries e WHERE e.sensor_id = s.id),
    (SELECT last(e.driver ORDER BY seq, position) FROM device_entries e WHERE e.sensor_id = s.id),
    (SELECT max_by(p.gateway_id, p.id) FROM publications p WHERE p.sensor_id = s.id)
FROM sensors s WHERE name = 'temporary_name_' || id
