SELECT created_at::DATE AS day, sensor_id, (sum(count(*)) OVER (PARTITION BY day))::BIGINT AS day_readings,
    count(*) AS estimate
FROM sensor_data WHERE sensor_id IS NOT NULL AND created_at IS NOT NULL GROUP BY day, sensor_id
QUALIFY estimate * 50 >= day_readings
