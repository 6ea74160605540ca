SELECT id, gateway_id, message, created_at FROM new_logs
