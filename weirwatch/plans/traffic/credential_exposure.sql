WITH uses AS (
    SELECT body ->> '$.gateway.uuid' AS gateway_id, field, body ->> ('$.' || field) AS secret, received_at
    FROM payloads, unnest(['git.token', 'broker_mqtt.pass']) places(field)
)
SELECT gateway_id, field, count(*) AS messages, count(DISTINCT secret) AS secrets, min(received_at) AS first_at,
    max(received_at) AS last_at, max(sharing) AS widest_use
FROM (SELECT *, count(DISTINCT gateway_id) OVER (PARTITION BY field, secret) AS sharing FROM uses WHERE secret <> '')
GROUP BY ALL
