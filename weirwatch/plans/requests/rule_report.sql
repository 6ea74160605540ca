SELECT id, place // 30 + 1 AS page, (place % 30 + 1)::INT AS line, coalesce(label, sensor_id) AS sensor,
    condition, value
FROM (SELECT *, row_number() OVER (ORDER BY id) - 1 AS place FROM alert_rules)
LEFT JOIN sensor_labels USING (sensor_id)
