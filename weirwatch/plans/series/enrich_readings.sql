SELECT r.id, sensor_id, value, gathered_at, r.created_at, sensor_name, type_id, t.unit, gateway_id, environment_id,
    e.name AS environment_name
FROM placed_readings r LEFT JOIN sensor_types t ON t.id = type_id LEFT JOIN environments e ON e.id = environment_id
