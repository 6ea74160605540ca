WITH tests AS (
    SELECT rule_id, id, coalesce(sign(value - threshold) = side, false) AS met
    FROM rules JOIN readings USING (sensor_id) WHERE value IS NOT NULL
), changes AS (
    SELECT * FROM tests QUALIFY met <> lag(met, 1, false) OVER (PARTITION BY rule_id ORDER BY id)
)
SELECT rule_id, count(*) FILTER (met) AS times_raised, count(*) FILTER (NOT met) AS times_cleared,
    max_by(met, id) AS is_raised, max(id) AS last_change_id
FROM changes GROUP BY rule_id
