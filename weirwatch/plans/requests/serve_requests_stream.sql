SELECT seq, kind, status, row_id FROM starts
UNION ALL SELECT seq, kind, status, row_id FROM adds
UNION ALL
SELECT seq, kind, CASE WHEN NOT is_valid THEN 'invalid' WHEN row_id IS NULL THEN 'not_found' ELSE 'deleted' END, row_id
FROM deletes LEFT JOIN deletions USING (seq)
