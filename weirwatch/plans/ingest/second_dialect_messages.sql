WITH contents AS (
    SELECT seq, owner_id, gathered_at, value, CASE WHEN kind = 'log' THEN data END AS message,
        CASE WHEN kind = 'identification' THEN (
            SELECT count(*) FROM listed_devices d
            WHERE d.seq = j.seq AND d.translated AND d.sensor_id IS NOT NULL AND d.type_id IS NOT NULL
        )::INT END AS typed_devices
    FROM checked j WHERE translated AND reason IS NULL
)
SELECT j.seq, j.kind, j.reason, c.* EXCLUDE (seq) FROM checked j LEFT JOIN contents c ON c.seq = j.seq
WHERE j.translated
