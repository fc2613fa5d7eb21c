SELECT * FROM sensor_processed WHERE window_start >= (SELECT max(window_start) FROM sensor_processed) - INTERVAL 24 HOUR
