WITH fired AS (
    SELECT r.*, n.id AS reading_id, n.value,
        coalesce(w.name, t.description, n.sensor_name, 'Sensor ' || n.sensor_id) AS name,
        coalesce(w.unit, ' ' || t.unit, '') AS unit
    FROM rules r JOIN newest_of_sensor n USING (sensor_id)
    LEFT JOIN weather_wording w ON w.type_id = n.type_id LEFT JOIN sensor_types t ON t.id = n.type_id
    WHERE sign(n.value - threshold) = side
)
SELECT rule_id, subscriber_id, code, sensor_id, reading_id, value,
    'Alerta acionado!' || chr(10) || chr(10) || name || ' está '
        || CASE side WHEN -1 THEN 'abaixo dos ' WHEN 0 THEN 'igual a ' ELSE 'acima dos ' END
        || threshold_text || unit || '.'
        || if(side = 0, '', chr(10) || name || ' no momento é de ' || value || unit || '.') AS message
FROM fired, recipients
