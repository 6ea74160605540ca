SELECT f.tick::DATE AS day, g.environment_id, count(*) AS firings, count(DISTINCT f.rule_id) AS fired_rules,
    count(*) FILTER (earlier.tick IS NULL) AS first_firings,
    count(*) FILTER (floor(epoch(f.tick - f.created_at)) > 7200) AS stale_firings,
    count(*) * (SELECT count(*) FROM recipients) AS notifications
FROM firings f
LEFT JOIN firings earlier ON earlier.rule_id = f.rule_id AND earlier.tick = f.tick - INTERVAL 10 MINUTE
LEFT JOIN sensors s ON s.id = f.sensor_id
LEFT JOIN gateways g ON g.id = s.gateway_id
GROUP BY 1, 2
