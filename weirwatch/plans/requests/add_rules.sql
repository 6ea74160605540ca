SELECT seq, status, row_id AS rule_id, sensor_id, condition, value FROM adds WHERE status = 'created'
UNION ALL
SELECT seq, status, NULL, NULL, NULL, NULL FROM adds WHERE status <> 'created'
