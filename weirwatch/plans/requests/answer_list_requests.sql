SELECT *, (rules + 29) // 30 AS pages FROM list_answers
