SELECT seq, kind, code, message AS reply, follow_up, NULL::BIGINT AS rule_count FROM rule_answers
UNION ALL
SELECT seq, 'list', code, 'TABELA DE ALERTAS', NULL, rules FROM list_answers
UNION ALL
SELECT seq, kind, code, CASE WHEN status <> 'too_long' THEN
    'Olá, ' || code || E'! Bem-vindo ao bot. Escolha um ambiente para continuar:\n\n/1 - Barragem\n/2 - Reservatórios'
END, NULL, NULL FROM starts
UNION ALL
SELECT seq, 'snapshot', code,
    coalesce(strftime(measured_at, '%d-%m-%Y às %H:%M'), 'NULL às NULL')
        || E'\n\nTemperatura: ' || coalesce(temperature::VARCHAR, 'NULL')
        || E'°C\nUmidade: ' || coalesce(humidity::VARCHAR, 'NULL')
        || E'%\nVento: ' || coalesce(wind::VARCHAR, 'NULL') || ' km/h',
    NULL, NULL
FROM snapshot_answers
