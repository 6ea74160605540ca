SELECT rule_id, min(tick) AS first_tick, max(tick) AS last_tick, sensor_id, count(*) AS ticks,
    min(value) AS min_value, max(value) AS max_value, max(tick) = (SELECT max(tick) FROM ticks) AS ongoing
FROM (SELECT *, epoch(tick) - 600 * row_number() OVER (PARTITION BY rule_id ORDER BY tick) AS episode FROM firings)
GROUP BY rule_id, sensor_id, episode
