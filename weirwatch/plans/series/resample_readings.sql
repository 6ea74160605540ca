WITH steps AS (
    SELECT *, lag(t) OVER in_time AS t0, lag(v) OVER in_time AS v0
    FROM (SELECT sensor_id, epoch_us(gathered_at) AS t, max_by(value, id) AS v FROM series GROUP BY ALL)
    WINDOW in_time AS (PARTITION BY sensor_id ORDER BY t)
)
SELECT sensor_id, make_timestamp(t) AS grid_time, v AS value, false AS interpolated
FROM steps WHERE t % 600_000_000 = 0
UNION ALL
SELECT sensor_id, make_timestamp(point), v0 + (v - v0) * ((point - t0) / (t - t0)), true
FROM (
    SELECT *, unnest(range(t0 // 600_000_000 * 600_000_000, t, 600_000_000)) AS point
    FROM steps WHERE (t - t0) // 1_000_000 <= 7200
)
WHERE point > t0
