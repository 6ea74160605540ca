SELECT rule_id, 'unknown_sensor' AS problem, NULL::BIGINT AS same_as FROM rules r
    WHERE NOT EXISTS (SELECT 1 FROM sensors s WHERE s.id = r.sensor_id)
UNION ALL SELECT rule_id, 'unlabelled', NULL FROM rules WHERE label IS NULL
UNION ALL SELECT rule_id, 'no_values', NULL FROM rules r
    WHERE NOT EXISTS (SELECT 1 FROM readings v WHERE v.sensor_id = r.sensor_id AND v.value IS NOT NULL)
UNION ALL SELECT rule_id, 'bad_condition', NULL FROM rules WHERE side IS NULL
UNION ALL SELECT rule_id, 'bad_threshold', NULL FROM rules WHERE threshold IS NULL
UNION ALL SELECT rule_id, 'type_mismatch', NULL FROM rules r JOIN sensors s ON s.id = r.sensor_id
    WHERE s.type_id <> r.rule_type
UNION ALL SELECT r.rule_id, 'duplicate', min(o.rule_id) FROM rules r JOIN rules o USING (sensor_id, side, threshold)
    WHERE o.rule_id < r.rule_id GROUP BY r.rule_id
