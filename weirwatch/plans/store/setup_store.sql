WITH seeds(table_name, row_count, names) AS (
    VALUES ('sensor_types', 6, 'temperature|humidity|conductivity|ph|pressure|wind'),
        ('environments', 24, (SELECT string_agg('Reservatório R' || n, '|' ORDER BY n) FROM range(1, 25) t(n)))
), stored(table_name, names) AS (
    SELECT 'sensor_types', coalesce(string_agg(name, '|' ORDER BY id), '') FROM sensor_types
    UNION ALL SELECT 'environments', coalesce(string_agg(name, '|' ORDER BY id), '') FROM environments
), before AS (
    SELECT 'existing' AS store, * FROM core_counts UNION ALL SELECT 'fresh', table_name, 0 FROM core_counts
)
SELECT store, table_name, if(b.row_count > 0, b.row_count, coalesce(seeds.row_count, 0))::BIGINT AS row_count,
    if(b.row_count > 0, stored.names, seeds.names) AS names
FROM before b LEFT JOIN seeds USING (table_name) LEFT JOIN stored USING (table_name)
