SELECT device_id, sensor, event_time AS last_time, x AS last_value, ${in_alert} AS in_alert
FROM sensor_raw ${by_sensor}
WHERE isfinite(x) AND sensor <> 'light_lux'
QUALIFY row_number() OVER (PARTITION BY device_id, sensor ORDER BY event_time DESC, write_id DESC) = 1
