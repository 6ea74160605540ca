SELECT seq, rule_id, CASE
    WHEN NOT is_valid THEN 'invalid'
    WHEN rule_id IN (SELECT id FROM alert_rules) AND seq = min(seq) OVER (PARTITION BY rule_id) THEN 'deleted'
    ELSE 'not_found'
END AS status
FROM deletes
