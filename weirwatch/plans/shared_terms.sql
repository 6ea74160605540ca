-- Terms that the plain SQL of the queries has in common. A query's own SQL follows these lines.
WITH
readings AS (
    SELECT *, CASE
        WHEN regexp_full_match(data, ' *[+-]?([0-9]+\.?[0-9]*|\.[0-9]+)([eE][+-]?[0-9]+)? *')
            AND isfinite(TRY_CAST(data AS DOUBLE))
        THEN TRY_CAST(data AS DOUBLE)
    END AS value
    FROM sensor_data
),
placed_readings AS (
    SELECT r.*, s.name AS sensor_name, s.type_id, s.gateway_id, g.environment_id
    FROM readings r
    LEFT JOIN sensors s ON s.id = r.sensor_id
    LEFT JOIN gateways g ON g.id = s.gateway_id
),
series AS (
    SELECT * FROM placed_readings WHERE sensor_id IS NOT NULL AND gathered_at IS NOT NULL AND value IS NOT NULL
),
newest_of_sensor AS (
    SELECT * FROM placed_readings WHERE sensor_id IS NOT NULL
    QUALIFY row_number() OVER (PARTITION BY sensor_id ORDER BY created_at DESC NULLS LAST, id DESC) = 1
),
newest_of_type AS (
    SELECT * FROM placed_readings WHERE type_id IS NOT NULL
    QUALIFY row_number() OVER (PARTITION BY type_id ORDER BY created_at DESC NULLS LAST, id DESC) = 1
),
-- A value meets a rule if sign(value - threshold) = side.
rules AS (
    SELECT r.id AS rule_id, r.sensor_id, r.type_id AS rule_type, r.value AS threshold_text, l.label,
        CASE r.condition WHEN 'MENOR_QUE' THEN -1 WHEN 'IGUAL' THEN 0 WHEN 'MAIOR_QUE' THEN 1 END AS side,
        CASE
            WHEN regexp_full_match(r.value, ' *[+-]?([0-9]+\.?[0-9]*|\.[0-9]+)([eE][+-]?[0-9]+)? *')
                AND isfinite(TRY_CAST(r.value AS DOUBLE))
            THEN TRY_CAST(r.value AS DOUBLE)
        END AS threshold
    FROM alert_rules r LEFT JOIN sensor_labels l USING (sensor_id)
),
label_matches AS (
    SELECT r.*, n.id AS reading_id, n.type_id, n.value
    FROM rules r JOIN newest_of_type n ON upper(n.sensor_name) = r.label AND n.type_id IN (1, 2, 6)
    QUALIFY row_number() OVER (PARTITION BY r.rule_id ORDER BY n.type_id) = 1
),
weather_wording(type_id, name, unit) AS (
    VALUES (1, 'Temperatura', '°C'), (2, 'Umidade', '%'), (6, 'Vento', ' km/h')
),
recipients AS (
    SELECT id AS subscriber_id, code FROM subscribers WHERE active AND code IS NOT NULL
),
ticks AS (
    SELECT make_timestamp(unnest(generate_series(low, high)) * 600000000) AS tick
    FROM (
        SELECT ceil(epoch(min(created_at)) / 600)::BIGINT AS low, ceil(epoch(max(created_at)) / 600)::BIGINT AS high
        FROM sensor_data
    )
),
arrivals_of_sensor AS (
    SELECT * FROM readings WHERE created_at IS NOT NULL
    QUALIFY row_number() OVER (PARTITION BY sensor_id, created_at ORDER BY id DESC) = 1
),
arrivals_of_type AS (
    SELECT * FROM placed_readings WHERE created_at IS NOT NULL
    QUALIFY row_number() OVER (PARTITION BY type_id, created_at ORDER BY id DESC) = 1
),
firings AS (
    SELECT c.tick, c.rule_id, c.sensor_id, a.id AS reading_id, a.value, a.created_at
    FROM (SELECT * FROM ticks, rules) c
    ASOF JOIN arrivals_of_sensor a ON a.sensor_id = c.sensor_id AND c.tick >= a.created_at
    WHERE sign(a.value - c.threshold) = c.side
),
payloads AS (
    SELECT *, CASE WHEN json_valid(text) THEN CASE WHEN json_type(text) = 'OBJECT' THEN text::JSON END END AS body
    FROM (SELECT *, decode(payload, 'ignore') AS text FROM raw_messages)
),
drivers(driver, alias, type_id) AS (
    VALUES ('temperature', 'driver_temp', 1::BIGINT), ('humidity', 'driver_umid', 2),
        ('conductivity', 'driver_cond', 3), ('ph', 'ph', 4), ('pressure', 'driver_nivel', 5), ('wind', 'driver_vento', 6)
),
-- Every message as it stands, and those of the second dialect once more, translated.
fields AS (
    SELECT seq, received_at, body, false AS translated, body ->> 'type' AS kind, body ->> 'uuid' AS sensor_id,
        body ->> '$.gateway.uuid' AS gateway_id, body ->> 'gathered_at' AS time_text, body -> '$.devices' AS devices
    FROM payloads
    UNION ALL
    SELECT seq, received_at, body, true,
        CASE body ->> 'type' WHEN 'collect' THEN 'publication' WHEN 'configuration' THEN 'identification' ELSE 'log' END,
        body ->> 'uuid_sensor', coalesce(body ->> '$.gateway.uuid', body ->> 'uuid_gateway'),
        regexp_replace(body ->> 'date', ' ', 'T'), body -> '$.sensors'
    FROM payloads
    WHERE (body ->> 'type') IN ('collect', 'configuration')
        OR ((body ->> 'type') = 'log' AND (body ->> 'uuid_gateway') IS NOT NULL AND (body ->> 'gateway') IS NULL)
),
listed_devices AS (
    SELECT e.*, d.type_id
    FROM (
        SELECT *, entry ->> 'uuid' AS sensor_id, entry ->> 'name' AS name, entry ->> 'driver' AS driver
        FROM (
            SELECT seq, translated, unnest(items) AS entry, (generate_subscripts(items, 1) - 1)::INT AS position
            FROM (SELECT *, devices -> '$[*]' AS items FROM fields WHERE json_type(devices) = 'ARRAY')
        )
    ) e
    LEFT JOIN drivers d ON e.driver = d.driver OR (e.translated AND e.driver = d.alias)
),
checked AS (
    SELECT *, CASE WHEN kind = 'publication' THEN printf('%.1f', number)::DOUBLE END AS value,
        CASE
            WHEN body IS NULL THEN 'malformed_json'
            WHEN coalesce(kind, '') NOT IN ('publication', 'identification', 'log') THEN 'unknown_type'
            WHEN gathered_at IS NULL THEN 'bad_timestamp'
            WHEN owner_id IS NULL THEN 'missing_id'
            WHEN kind = 'publication' AND data IS NOT NULL AND number IS NULL THEN 'bad_value'
            WHEN length(owner_id) > 36 OR (kind = 'log' AND strlen(data) > 65535) THEN 'too_long'
            WHEN kind = 'identification' AND (length(gateway_name) > 255 OR EXISTS (
                SELECT 1 FROM listed_devices d
                WHERE d.seq = f.seq AND d.translated = f.translated AND d.sensor_id IS NOT NULL
                    AND d.type_id IS NOT NULL AND (length(d.sensor_id) > 36 OR length(d.name) > 255)
            )) THEN 'too_long'
        END AS reason
    FROM (
        SELECT *, body ->> 'data' AS data, body ->> '$.gateway.name' AS gateway_name,
            if(kind = 'publication', sensor_id, gateway_id) AS owner_id,
            try_strptime(
                regexp_extract(time_text, '^(\d{4}-\d\d?-\d\d?T\d\d?:\d\d?:\d\d?)([.Z+-]|$)', 1), '%Y-%m-%dT%H:%M:%S'
            ) AS gathered_at,
            CASE
                WHEN regexp_full_match(data, ' *[+-]?([0-9]+\.?[0-9]*|\.[0-9]+)([eE][+-]?[0-9]+)? *')
                    AND isfinite(TRY_CAST(data AS DOUBLE))
                THEN TRY_CAST(data AS DOUBLE)
            END AS number
        FROM fields
    ) f
),
accepted AS (
    SELECT * FROM checked WHERE reason IS NULL AND NOT translated
),
publications AS (
    SELECT seq AS id, sensor_id, gateway_id, value, gathered_at, received_at AS created_at
    FROM accepted WHERE kind = 'publication'
),
new_logs AS (
    SELECT seq AS id, gateway_id, data AS message, gathered_at AS created_at FROM accepted WHERE kind = 'log'
),
device_entries AS (
    SELECT d.*, a.gateway_id, a.gateway_name, a.received_at
    FROM accepted a JOIN listed_devices d USING (seq, translated)
    WHERE a.kind = 'identification'
),
typed_entries AS (
    SELECT * FROM device_entries WHERE sensor_id IS NOT NULL AND type_id IS NOT NULL
),
last_typed_entries AS (
    SELECT * FROM typed_entries
    QUALIFY row_number() OVER (PARTITION BY sensor_id ORDER BY seq DESC, position DESC) = 1
),
gateways_after AS (
    SELECT * FROM gateways
    UNION ALL
    SELECT gateway_id, NULL, if(kind = 'log', 'temporary_name_' || gateway_id, gateway_name), received_at, received_at
    FROM accepted
    WHERE kind <> 'publication' AND gateway_id NOT IN (SELECT id FROM gateways)
    QUALIFY row_number() OVER (PARTITION BY gateway_id ORDER BY seq) = 1
),
sensors_after AS (
    SELECT * FROM sensors WHERE id NOT IN (SELECT sensor_id FROM last_typed_entries)
    UNION ALL
    SELECT e.sensor_id, e.gateway_id, e.type_id, e.name, s.description, e.received_at, e.received_at
    FROM last_typed_entries e LEFT JOIN sensors s ON s.id = e.sensor_id
    UNION ALL
    SELECT sensor_id, NULL, NULL, 'temporary_name_' || sensor_id, NULL, min_by(created_at, id), min_by(created_at, id)
    FROM publications
    WHERE sensor_id NOT IN (SELECT id FROM sensors UNION SELECT sensor_id FROM last_typed_entries)
    GROUP BY sensor_id
),
requests AS (
    SELECT DISTINCT * FROM bot_requests
),
starts AS (
    SELECT *, CASE WHEN status = 'registered' THEN
        (SELECT coalesce(max(id), 0) FROM subscribers) + row_number() OVER (PARTITION BY status ORDER BY seq)
    END AS row_id
    FROM (
        SELECT seq, kind, code, received_at, CASE
            WHEN length(code) > 16 THEN 'too_long'
            WHEN code IN (SELECT code FROM subscribers) OR seq > min(seq) OVER (PARTITION BY code) THEN 'known'
            ELSE 'registered'
        END AS status
        FROM requests WHERE kind = 'start'
    )
),
adds AS (
    SELECT *, CASE WHEN status = 'created' THEN
        (SELECT coalesce(max(id), 0) FROM alert_rules) + row_number() OVER (PARTITION BY status ORDER BY seq)
    END AS row_id
    FROM (
        SELECT q.seq, q.kind, l.sensor_id, q.condition[2:] AS condition, q.value[2:] AS value, CASE
            WHEN l.sensor_id IS NULL THEN 'bad_sensor'
            WHEN coalesce(q.condition, '') NOT IN ('/IGUAL', '/MENOR_QUE', '/MAIOR_QUE') THEN 'bad_condition'
            WHEN (
                regexp_full_match(q.value, '/[0-9]+\.?[0-9]*([eE][+-]?[0-9]+)? *') AND length(q.value) <= 13
                AND isfinite(TRY_CAST(q.value[2:] AS DOUBLE))
            ) IS NOT TRUE THEN 'bad_value'
            WHEN l.sensor_id NOT IN (SELECT id FROM sensors) THEN 'unknown_sensor'
            ELSE 'created'
        END AS status
        FROM requests q
        LEFT JOIN (SELECT label, min(sensor_id) AS sensor_id FROM sensor_labels GROUP BY label) l
            ON q.sensor = '/' || l.label
        WHERE q.kind = 'add'
    )
),
deletes AS (
    SELECT seq, kind, coalesce(regexp_full_match(value, '/[0-9]+'), false) AS is_valid,
        CASE WHEN is_valid THEN TRY_CAST(value[2:] AS BIGINT) END AS rule_id
    FROM requests WHERE kind = 'delete'
),
deletions AS (
    SELECT rule_id AS row_id, min(seq) AS seq FROM deletes d
    WHERE rule_id IN (SELECT id FROM alert_rules)
        OR EXISTS (SELECT 1 FROM adds a WHERE a.row_id = d.rule_id AND a.seq < d.seq)
    GROUP BY rule_id
),
rules_ever AS (
    SELECT id AS rule_id, sensor_id, condition, value, NULL::BIGINT AS from_seq FROM alert_rules
    UNION ALL SELECT row_id, sensor_id, condition, value, seq FROM adds WHERE status = 'created'
),
rule_answers AS (
    SELECT seq, code, q.kind,
        CASE
            WHEN a.status = 'created' THEN 'Alerta criado!'
            WHEN a.status = 'unknown_sensor' THEN 'Não foi possível criar o alerta.'
            WHEN seq IN (SELECT seq FROM deletions) THEN 'Alerta excluído!'
            WHEN d.is_valid THEN 'Nenhum alerta com ID = ' || q.value[2:] || ' foi encontrado.'
            ELSE 'Desculpe, não entendi esse comando.'
        END AS message,
        CASE
            WHEN a.status = 'bad_sensor' THEN E'Adicionar alerta para qual sensor?\n\n/TEMPERATURA\n/UMIDADE\n/VENTO'
            WHEN a.status = 'bad_condition' THEN E'Qual será a condição?\n\n/IGUAL\n/MENOR_QUE\n/MAIOR_QUE'
            WHEN a.status = 'bad_value' THEN E'Digite o valor de referência.\nPor exemplo: /23.'
            WHEN NOT d.is_valid THEN 'Para excluir um alerta, digite /3 novamente.'
        END AS follow_up
    FROM requests q LEFT JOIN adds a USING (seq) LEFT JOIN deletes d USING (seq)
    WHERE q.kind IN ('add', 'delete')
),
list_answers AS (
    SELECT seq, code, received_at,
        (SELECT count(*) FROM alert_rules) + (SELECT count(row_id) FROM adds a WHERE a.seq < q.seq)
            - (SELECT count(*) FROM deletions d WHERE d.seq < q.seq) AS rules
    FROM requests q WHERE kind = 'list'
),
snapshot_answers AS (
    SELECT q.seq, q.code, q.received_at, max(a.value) FILTER (q.type_id = 1) AS temperature,
        max(a.value) FILTER (q.type_id = 2) AS humidity, max(a.value) FILTER (q.type_id = 6) AS wind,
        max(a.created_at) FILTER (q.type_id = 1) AS measured_at
    FROM (SELECT * FROM requests, weather_wording WHERE kind = 'snapshot') q
    ASOF LEFT JOIN arrivals_of_type a ON a.type_id = q.type_id AND q.received_at >= a.created_at
    GROUP BY ALL
),
core_ids AS (
    SELECT 'environments' AS table_name, id::VARCHAR AS id FROM environments
    UNION ALL SELECT 'gateways', id FROM gateways
    UNION ALL SELECT 'sensor_types', id::VARCHAR FROM sensor_types
    UNION ALL SELECT 'sensors', id FROM sensors
    UNION ALL SELECT 'sensor_data', id::VARCHAR FROM sensor_data
    UNION ALL SELECT 'alert_rules', id::VARCHAR FROM alert_rules
    UNION ALL SELECT 'gateway_logs', id::VARCHAR FROM gateway_logs
    UNION ALL SELECT 'subscribers', id::VARCHAR FROM subscribers
),
core_counts AS (
    SELECT table_name, (SELECT count(*) FROM core_ids i WHERE i.table_name = t.table_name) AS row_count
    FROM unnest([
        'environments', 'gateways', 'sensor_types', 'sensors', 'sensor_data', 'alert_rules', 'gateway_logs', 'subscribers'
    ]) t(table_name)
)
