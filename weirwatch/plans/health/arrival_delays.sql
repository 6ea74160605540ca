WITH delays AS (
    SELECT *, floor(epoch(created_at - gathered_at)) AS delay,
        gathered_at < max(gathered_at) OVER (PARTITION BY sensor_id ORDER BY id) AS overtaken
    FROM placed_readings WHERE sensor_id IS NOT NULL AND gathered_at IS NOT NULL AND created_at IS NOT NULL
)
SELECT gateway_id, created_at::DATE AS day, count(*) AS readings, count(*) FILTER (delay < 0) AS ahead,
    count(*) FILTER (delay > 600 AND delay <= 365 * 86400) AS late,
    count(*) FILTER (delay > 365 * 86400) AS clock_resets, count(*) FILTER (overtaken) AS out_of_order,
    median(delay) AS median_delay
FROM delays GROUP BY ALL
