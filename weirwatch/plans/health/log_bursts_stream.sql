WITH flagged AS (
    SELECT *, epoch(created_at) - epoch(lag(created_at) OVER (PARTITION BY gateway_id ORDER BY created_at, id)) AS pause
    FROM gateway_logs WHERE gateway_id IS NOT NULL AND created_at IS NOT NULL
)
SELECT gateway_id, min(created_at) AS started_at, max(created_at) AS ended_at, count(*) AS lines,
    first(message ORDER BY created_at, id) AS first_message
FROM (SELECT *, count(*) FILTER (pause >= 60) OVER (PARTITION BY gateway_id ORDER BY created_at, id) AS run FROM flagged)
GROUP BY gateway_id, run HAVING count(*) >= 5
