WITH newest AS (
    SELECT * FROM (
        SELECT id, sensor_id, value, created_at, false AS is_new FROM readings
        UNION ALL SELECT id, sensor_id, value, created_at, true FROM publications
    ) QUALIFY row_number() OVER (PARTITION BY sensor_id ORDER BY created_at DESC NULLS LAST, id DESC, is_new DESC) = 1
)
SELECT rule_id, r.sensor_id, s.name AS sensor_name, s.type_id, n.id AS reading_id, n.value, n.created_at AS reading_at,
    (SELECT count(*) FROM recipients) AS notifications
FROM rules r JOIN newest n USING (sensor_id) LEFT JOIN sensors_after s ON s.id = r.sensor_id
WHERE sign(n.value - threshold) = side
