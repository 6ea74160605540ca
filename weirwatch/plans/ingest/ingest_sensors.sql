SELECT id, gateway_id, type_id, name, description, created_at, updated_at FROM sensors_after
