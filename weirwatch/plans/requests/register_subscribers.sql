SELECT id, code, active, created_at FROM subscribers
UNION ALL
SELECT row_id, code, true, received_at FROM starts WHERE status = 'registered'
