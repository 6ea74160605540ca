WITH patterned AS (
    SELECT *, count(gateway_id) OVER (PARTITION BY pattern, gateway_id) AS from_gateway
    FROM (
        SELECT *,
            trim(regexp_replace(regexp_replace(lower(message), '[0-9]+', '#', 'g'), '[ \t\r\n]+', ' ', 'g'), ' ') AS pattern
        FROM gateway_logs WHERE message IS NOT NULL
    )
)
SELECT pattern, count(*) AS lines, count(DISTINCT gateway_id) AS gateway_count, min(created_at) AS first_at,
    max(created_at) AS last_at, first(gateway_id ORDER BY from_gateway DESC, gateway_id) AS top_gateway
FROM patterned GROUP BY pattern
