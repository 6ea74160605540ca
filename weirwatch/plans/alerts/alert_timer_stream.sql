WITH newest AS (
    SELECT * FROM readings, range(1, 4) numbers(tick_no)
    WHERE tick_no > 1 OR created_at IS NULL OR created_at < (SELECT max(created_at)::DATE FROM sensor_data)
    QUALIFY row_number() OVER (PARTITION BY tick_no, sensor_id ORDER BY created_at DESC NULLS LAST, id DESC) = 1
)
SELECT tick_no::INT AS tick_no, rule_id, id AS reading_id, value, count(*) AS notifications
FROM rules JOIN newest USING (sensor_id), recipients
WHERE sign(value - threshold) = side
GROUP BY ALL
