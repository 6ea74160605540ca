SELECT rule_id, count(value) AS readings, count(*) FILTER (met) AS hits,
    count(*) FILTER (met) / nullif(count(value), 0) AS hit_share,
    min(created_at) FILTER (met) AS first_hit, max(created_at) FILTER (met) AS last_hit
FROM (SELECT *, sign(value - threshold) = side AS met FROM rules LEFT JOIN readings USING (sensor_id))
GROUP BY rule_id
