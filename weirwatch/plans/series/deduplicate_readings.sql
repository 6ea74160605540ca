WITH firsts AS (
    SELECT *, count(*) OVER copies_of AS copies FROM sensor_data
    WHERE sensor_id IS NOT NULL AND gathered_at IS NOT NULL
    WINDOW copies_of AS (PARTITION BY sensor_id, gathered_at, data)
    QUALIFY id = min(id) OVER copies_of
)
SELECT *, count(*) OVER (PARTITION BY sensor_id, gathered_at) > 1 AS conflict FROM firsts
UNION ALL
SELECT *, 1, false FROM sensor_data WHERE sensor_id IS NULL OR gathered_at IS NULL
