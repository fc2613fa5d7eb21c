-- The newest write of every point.
SELECT * FROM sensor_raw
QUALIFY row_number() OVER (PARTITION BY device_id, group_name, ts_source, event_time ORDER BY write_id DESC) = 1
