SELECT * FROM rule_answers
