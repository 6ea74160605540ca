WITH steps AS (
    SELECT sensor_id, lag(gathered_at) OVER (PARTITION BY sensor_id ORDER BY gathered_at) AS gap_start,
        gathered_at AS gap_end, floor(epoch(gap_end - gap_start))::BIGINT AS gap_seconds
    FROM (SELECT DISTINCT sensor_id, gathered_at FROM sensor_data WHERE sensor_id IS NOT NULL AND gathered_at IS NOT NULL)
)
SELECT *, median(gap_seconds) OVER (PARTITION BY sensor_id) AS usual_seconds FROM steps
QUALIFY gap_seconds > 600 AND gap_seconds > 3 * usual_seconds
