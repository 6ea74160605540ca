SELECT r.rule_id, r.sensor_id, coalesce(l.label, r.sensor_id) AS sensor, r.condition, r.value, r.from_seq,
    d.seq AS to_seq, adding.code AS added_by, deleting.code AS deleted_by
FROM rules_ever r
LEFT JOIN sensor_labels l ON l.sensor_id = r.sensor_id
LEFT JOIN requests adding ON adding.seq = r.from_seq
LEFT JOIN deletions d ON d.row_id = r.rule_id
LEFT JOIN requests deleting ON deleting.seq = d.seq
