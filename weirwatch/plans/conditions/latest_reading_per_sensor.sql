SELECT sensor_id, sensor_name, type_id, id AS reading_id, value, gathered_at, created_at FROM newest_of_sensor
