SELECT rule_id, subscriber_id, code, m.type_id, value,
    'Alerta acionado!' || chr(10) || chr(10) || name || ' está '
        || CASE side WHEN -1 THEN 'abaixo dos ' WHEN 0 THEN 'igual a ' ELSE 'acima dos ' END
        || threshold_text || unit || '.'
        || if(side = 0, '', chr(10) || name || ' no momento é de ' || value || unit || '.') AS message
FROM label_matches m JOIN weather_wording USING (type_id), recipients
WHERE sign(value - threshold) = side
