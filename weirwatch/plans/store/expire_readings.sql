WITH checked_readings AS (
    SELECT *, created_at IS NULL OR created_at >= date_trunc('day', max(created_at) OVER ()) - INTERVAL 3 DAY
        OR id IN (SELECT id FROM newest_of_sensor) AS live
    FROM sensor_data
)
SELECT sensor_id, count(*) FILTER (live) AS live_rows, count(*) FILTER (NOT live) AS archived_rows,
    min(created_at) FILTER (live) AS oldest_live, max(created_at) FILTER (NOT live) AS newest_archived
FROM checked_readings GROUP BY sensor_id
