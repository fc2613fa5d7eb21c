SELECT DISTINCT * FROM field_values WHERE device_id = 'rig-01' QUALIFY event_time >= max(event_time) OVER () - INTERVAL 1 HOUR
