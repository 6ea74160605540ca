SELECT * FROM snapshot_answers
