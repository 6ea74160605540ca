WITH checks AS (
    SELECT rule_id, sensor_id, make_timestamp(ceil(epoch(created_at) / 600)::BIGINT * 600000000) AS tick,
        bool_or(met) AS breached, NOT max_by(met, (created_at, id)) AS missed
    FROM (SELECT *, coalesce(sign(value - threshold) = side, false) AS met FROM rules JOIN readings USING (sensor_id))
    WHERE created_at IS NOT NULL
    GROUP BY ALL
)
SELECT rule_id, sensor_id, count(*) AS breached_ticks, count(*) FILTER (missed) AS missed_ticks,
    min(tick) FILTER (missed) AS first_missed, max(tick) FILTER (missed) AS last_missed
FROM checks WHERE breached GROUP BY ALL HAVING missed_ticks > 0
