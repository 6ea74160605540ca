SELECT sensor_id, date_trunc('hour', gathered_at) AS hour_start, count(*) AS readings,
    count(*) - count(value) AS missing, min(value) AS min_value, max(value) AS max_value, avg(value) AS mean_value,
    first(value ORDER BY gathered_at, id) FILTER (value IS NOT NULL) AS opening_value,
    last(value ORDER BY gathered_at, id) FILTER (value IS NOT NULL) AS closing_value
FROM readings WHERE sensor_id IS NOT NULL AND gathered_at IS NOT NULL GROUP BY ALL
