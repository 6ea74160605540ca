SELECT environment_id, type_id, time_bucket(INTERVAL 10 MINUTE, gathered_at) - to_minutes(10 * back) AS window_start,
    count(*) AS readings, min(value) AS min_value, max(value) AS max_value, avg(value) AS mean_value
FROM series, range(6) steps(back)
WHERE environment_id IS NOT NULL AND type_id IS NOT NULL
GROUP BY ALL
