SELECT seq, position, gateway_id, gateway_name, sensor_id, name, driver, type_id,
    CASE WHEN sensor_id IS NULL THEN 'no_uuid' WHEN type_id IS NULL THEN 'unknown_driver' ELSE 'typed' END AS outcome
FROM device_entries
