SELECT CASE WHEN json_type(body, '$.type') = 'VARCHAR' THEN body ->> 'type' END AS message_type, field,
    CASE WHEN kind = 'VARCHAR' THEN 'string' WHEN kind IN ('BIGINT', 'UBIGINT', 'DOUBLE') THEN 'number'
        ELSE lower(kind) END AS json_type,
    count(*) AS messages, min(seq) AS first_seq, max(seq) AS last_seq
FROM (
    SELECT *, json_type(body, '/' || replace(replace(field, '~', '~0'), '/', '~1')) AS kind
    FROM (SELECT seq, body, unnest(list_distinct(json_keys(body))) AS field FROM payloads)
)
GROUP BY 1, 2, 3
