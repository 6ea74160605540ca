SELECT r.rule_id, n.id AS own_reading_id, m.reading_id AS label_reading_id,
    CASE WHEN r.label IS NULL THEN 'unlabelled' WHEN m.reading_id IS NULL THEN 'silenced' ELSE 'other_sensor' END AS cause,
    coalesce(sign(n.value - r.threshold) = r.side, false) AS fires_by_sensor,
    coalesce(sign(m.value - r.threshold) = r.side, false) AS fires_by_label
FROM rules r LEFT JOIN newest_of_sensor n USING (sensor_id) LEFT JOIN label_matches m ON m.rule_id = r.rule_id
WHERE n.id IS DISTINCT FROM m.reading_id
