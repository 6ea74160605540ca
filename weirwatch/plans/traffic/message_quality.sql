SELECT coalesce(j.gateway_id, p.body ->> 'uuid_gateway') AS gateway_id, p.received_at::DATE AS day,
    count(*) AS messages, sum(octet_length(payload))::BIGINT AS payload_bytes, count(reason) AS rejected,
    count(*) FILTER (
        regexp_full_match(tries, ' *[+-]?([0-9]+\.?[0-9]*|\.[0-9]+)([eE][+-]?[0-9]+)? *')
        AND isfinite(TRY_CAST(tries AS DOUBLE)) AND TRY_CAST(tries AS DOUBLE) > 1
    ) AS retried,
    count(*) FILTER (seq > first_copy) AS resent
FROM (SELECT *, body ->> 'tries' AS tries, min(seq) OVER (PARTITION BY payload) AS first_copy FROM payloads) p
JOIN checked j USING (seq)
WHERE NOT translated GROUP BY 1, 2
