-- The device and time of every row of the five tables.
SELECT 'sensor_raw' AS table_name, device_id, event_time AS moment FROM sensor_raw
UNION ALL SELECT 'quality_event', device_id, event_time FROM quality_event
UNION ALL SELECT 'rejected_event', device_id, event_time FROM rejected_event
UNION ALL SELECT 'latency_metrics', device_id, event_time FROM latency_metrics
UNION ALL SELECT 'sensor_processed', device_id, window_start FROM sensor_processed
