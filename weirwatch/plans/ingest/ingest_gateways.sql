SELECT id, environment_id, name, created_at, updated_at FROM gateways_after
