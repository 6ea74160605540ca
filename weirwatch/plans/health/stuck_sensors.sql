WITH numbered AS (
    SELECT *, row_number() OVER (PARTITION BY sensor_id ORDER BY gathered_at DESC, id DESC) AS from_end,
        row_number() OVER (PARTITION BY sensor_id, value ORDER BY gathered_at DESC, id DESC) AS among_equal
    FROM series
)
SELECT sensor_id, min(gathered_at) AS started_at, max(gathered_at) AS ended_at, value, count(*) AS readings,
    min(from_end) = 1 AS ongoing
FROM numbered GROUP BY sensor_id, value, from_end - among_equal
HAVING count(*) >= 6 AND epoch(ended_at) - epoch(started_at) >= 21600
