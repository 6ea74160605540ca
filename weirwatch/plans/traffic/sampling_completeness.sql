WITH last_entries AS (
    SELECT *, entry ->> '$.operation_time.period' AS period FROM device_entries WHERE sensor_id IS NOT NULL
    QUALIFY row_number() OVER (PARTITION BY sensor_id ORDER BY seq DESC, position DESC) = 1
), counted AS (
    SELECT sensor_id, gateway_id, TRY_CAST(period AS BIGINT) AS period_seconds,
        (SELECT floor(epoch(max(received_at) - min(received_at)))::BIGINT FROM raw_messages)
            // period_seconds + 1 AS expected,
        (SELECT count(DISTINCT gathered_at) FROM publications p WHERE p.sensor_id = e.sensor_id) AS received
    FROM last_entries e
    WHERE (entry ->> 'status') = 'true' AND regexp_full_match(period, '[0-9]+') AND TRY_CAST(period AS BIGINT) > 0
)
SELECT *, received / expected AS completeness FROM counted
