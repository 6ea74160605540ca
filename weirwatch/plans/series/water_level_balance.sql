WITH steps AS (
    SELECT *, floor(epoch(gathered_at - lag(gathered_at) OVER in_time)) AS duration, lag(v) OVER in_time AS v0
    FROM (SELECT sensor_id, gathered_at, max_by(value, id) AS v FROM series WHERE type_id = 5 AND value >= 0 GROUP BY ALL)
    WINDOW in_time AS (PARTITION BY sensor_id ORDER BY gathered_at)
)
SELECT sensor_id, gathered_at::DATE AS day, sum(greatest(v - v0, 0)) AS risen, sum(greatest(v0 - v, 0)) AS fallen,
    sum(duration)::BIGINT AS covered_seconds, sum((v + v0) / 2 * duration) / sum(duration) AS mean_level
FROM steps WHERE duration <= 7200 GROUP BY ALL
