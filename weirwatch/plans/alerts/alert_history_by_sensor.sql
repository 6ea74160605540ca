SELECT tick, rule_id, reading_id, value FROM firings
