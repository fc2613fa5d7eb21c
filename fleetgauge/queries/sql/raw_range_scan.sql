SELECT device_id, group_name, ts_source, event_time, seq,
    ${measurements}
FROM (${stored_readings})
WHERE event_time >= (SELECT max(event_time) FROM sensor_raw) - INTERVAL 1 HOUR
