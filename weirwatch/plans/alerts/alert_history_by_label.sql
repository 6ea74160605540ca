WITH tested AS (
    SELECT c.tick, r.*, a.type_id, a.id AS reading_id, a.value
    FROM (SELECT * FROM ticks, weather_wording) c
    ASOF JOIN arrivals_of_type a ON a.type_id = c.type_id AND c.tick >= a.created_at
    JOIN rules r ON r.label = upper(a.sensor_name)
    QUALIFY row_number() OVER (PARTITION BY c.tick, r.rule_id ORDER BY a.type_id) = 1
)
SELECT tick, rule_id, type_id, reading_id, value FROM tested WHERE sign(value - threshold) = side
