WITH
lives AS (
    SELECT r.rule_id, r.sensor_id, adding.received_at AS begins, deleting.received_at AS ends,
        CASE r.condition WHEN 'MENOR_QUE' THEN -1 WHEN 'IGUAL' THEN 0 WHEN 'MAIOR_QUE' THEN 1 END AS side,
        if(r.from_seq IS NULL, given.threshold, TRY_CAST(r.value AS DOUBLE)) AS threshold
    FROM rules_ever r
    LEFT JOIN rules given ON given.rule_id = r.rule_id
    LEFT JOIN requests adding ON adding.seq = r.from_seq
    LEFT JOIN deletions d ON d.row_id = r.rule_id
    LEFT JOIN requests deleting ON deleting.seq = d.seq
),
fired AS (
    SELECT c.tick, c.rule_id
    FROM (SELECT * FROM ticks, lives WHERE coalesce(tick >= begins, true) AND coalesce(tick < ends, true)) c
    ASOF JOIN arrivals_of_sensor a ON a.sensor_id = c.sensor_id AND c.tick >= a.created_at
    WHERE sign(a.value - c.threshold) = c.side
),
listeners AS (
    SELECT subscriber_id, code, NULL AS joins FROM recipients
    UNION ALL SELECT row_id, code, received_at FROM starts WHERE status = 'registered'
)
SELECT subscriber_id, tick::DATE AS day, code, count(*) AS notifications, count(DISTINCT rule_id) AS fired_rules,
    min(tick) AS first_tick, max(tick) AS last_tick
FROM fired, listeners
WHERE coalesce(tick >= joins, true)
GROUP BY ALL
