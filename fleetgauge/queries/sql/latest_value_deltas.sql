SELECT device_id, sensor, event_time AS last_time, x AS last_value, lead(x) OVER newest_first AS previous_value,
    coalesce(x - previous_value, 0) AS delta
FROM (${stored_readings}) ${by_sensor}
WHERE isfinite(x)
WINDOW newest_first AS (PARTITION BY device_id, sensor ORDER BY event_time DESC, write_id DESC)
QUALIFY row_number() OVER newest_first = 1
