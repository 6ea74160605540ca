WITH nearest AS (
    SELECT t.id AS reading_id, p.type_id, p.id, p.value
    FROM series t JOIN series p ON p.gateway_id = t.gateway_id AND p.type_id IN (2, 6)
        AND p.gathered_at > t.gathered_at - INTERVAL 601 SECOND AND p.gathered_at < t.gathered_at + INTERVAL 601 SECOND
    WHERE t.type_id = 1
    QUALIFY row_number() OVER (
        PARTITION BY t.id, p.type_id ORDER BY abs(epoch(p.gathered_at) - epoch(t.gathered_at)), p.gathered_at, p.id DESC
    ) = 1
)
SELECT t.id AS reading_id, gateway_id, gathered_at, t.value AS temperature,
    h.id AS humidity_id, h.value AS humidity, w.id AS wind_id, w.value AS wind
FROM series t
LEFT JOIN nearest h ON h.reading_id = t.id AND h.type_id = 2
LEFT JOIN nearest w ON w.reading_id = t.id AND w.type_id = 6
WHERE t.type_id = 1 AND gateway_id IS NOT NULL
