SELECT type_id, id AS reading_id, sensor_id, sensor_name, value, created_at FROM newest_of_type
