WITH equipment AS (
    SELECT g.environment_id, s.type_id, s.id, n.id AS reading_id, n.sensor_id, n.value, n.created_at,
        (SELECT count(*) FROM rules r WHERE r.sensor_id = s.id AND sign(n.value - r.threshold) = r.side) AS firing
    FROM sensors s JOIN gateways g ON g.id = s.gateway_id LEFT JOIN newest_of_sensor n ON n.sensor_id = s.id
)
SELECT e.id AS environment_id, t.id AS type_id, e.name AS environment_name, t.unit,
    count(q.id) OVER board AS sensor_count, q.sensor_id, q.value, q.created_at,
    coalesce(sum(q.firing) OVER board, 0)::BIGINT AS firing_rules
FROM environments e JOIN sensor_types t ON true LEFT JOIN equipment q ON q.environment_id = e.id AND q.type_id = t.id
WINDOW board AS (PARTITION BY e.id, t.id)
QUALIFY row_number() OVER (board ORDER BY q.created_at DESC NULLS LAST, q.reading_id DESC NULLS LAST) = 1
