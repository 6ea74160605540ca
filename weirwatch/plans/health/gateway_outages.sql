WITH silences AS (
    SELECT gateway_id, lag(created_at) OVER (PARTITION BY gateway_id ORDER BY created_at) AS silent_from,
        created_at AS back_at
    FROM placed_readings WHERE gateway_id IS NOT NULL AND created_at IS NOT NULL
    QUALIFY floor(epoch(back_at - silent_from)) > 7200
)
SELECT s.gateway_id, s.silent_from, s.back_at,
    (
        SELECT count(*) FROM placed_readings r
        WHERE r.gateway_id = s.gateway_id AND r.gathered_at > s.silent_from AND r.gathered_at < s.back_at
            AND r.created_at >= s.back_at
    ) AS recovered,
    count(l.id) AS logs_before, last(l.message ORDER BY l.created_at, l.id) AS last_log
FROM silences s
LEFT JOIN gateway_logs l
    ON l.gateway_id = s.gateway_id AND l.created_at BETWEEN s.silent_from - INTERVAL 6 HOUR AND s.silent_from
GROUP BY s.gateway_id, s.silent_from, s.back_at
