SELECT device_id, max(event_time) AS last_time, row_number() OVER (ORDER BY device_id) AS list_position
FROM sensor_raw
GROUP BY device_id
HAVING max(event_time) >= (SELECT max(event_time) FROM sensor_raw) - INTERVAL 24 HOUR
