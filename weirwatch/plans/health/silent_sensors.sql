WITH heard AS (
    SELECT s.id AS sensor_id, s.gateway_id, max(r.created_at) AS last_seen,
        floor(epoch((SELECT max(created_at) FROM sensor_data) - max(r.created_at)))::BIGINT AS silent_seconds
    FROM sensors s LEFT JOIN sensor_data r ON r.sensor_id = s.id GROUP BY s.id, s.gateway_id
)
SELECT *, (SELECT count(*) FROM alert_rules r WHERE r.sensor_id = h.sensor_id) AS rule_count,
    CASE WHEN gateway_id IS NOT NULL THEN
        EXISTS (SELECT 1 FROM heard o WHERE o.gateway_id = h.gateway_id AND o.silent_seconds <= 7200)
    END AS gateway_alive
FROM heard h WHERE last_seen IS NULL OR silent_seconds > 7200
