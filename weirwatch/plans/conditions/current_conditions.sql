SELECT max(value) FILTER (type_id = 1) AS temperature, max(value) FILTER (type_id = 2) AS humidity,
    max(value) FILTER (type_id = 6) AS wind, max(created_at) FILTER (type_id = 1) AS measured_at,
    coalesce(strftime(measured_at, '%d-%m-%Y às %H:%M'), 'NULL às NULL') || chr(10) || chr(10)
        || 'Temperatura: ' || coalesce(temperature::VARCHAR, 'NULL') || '°C' || chr(10)
        || 'Umidade: ' || coalesce(humidity::VARCHAR, 'NULL') || '%' || chr(10)
        || 'Vento: ' || coalesce(wind::VARCHAR, 'NULL') || ' km/h' AS message
FROM newest_of_type
