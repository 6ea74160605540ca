WITH mixed AS (
    SELECT * FROM checked WHERE reason IS NULL
), announced AS (
    SELECT d.sensor_id AS id, m.gateway_id, d.type_id, d.name
    FROM mixed m JOIN listed_devices d USING (seq, translated)
    WHERE m.kind = 'identification' AND d.sensor_id IS NOT NULL AND d.type_id IS NOT NULL
    QUALIFY row_number() OVER (PARTITION BY d.sensor_id ORDER BY seq DESC, position DESC) = 1
), heard AS (
    SELECT sensor_id AS id, count(*) FILTER (NOT translated) AS plain, count(*) FILTER (translated) AS adapted,
        last(value ORDER BY received_at, seq) AS newest_value
    FROM mixed WHERE kind = 'publication' GROUP BY sensor_id
), registry AS (
    SELECT * FROM (
        SELECT *, 1 AS precedence FROM announced
        UNION ALL SELECT id, gateway_id, type_id, name, 2 FROM sensors
        UNION ALL SELECT id, NULL, NULL, 'temporary_name_' || id, 3 FROM heard
    ) QUALIFY row_number() OVER (PARTITION BY id ORDER BY precedence) = 1
)
SELECT id, gateway_id, type_id, name, coalesce(plain, 0) AS first_dialect, coalesce(adapted, 0) AS second_dialect,
    newest_value
FROM registry LEFT JOIN heard USING (id)
