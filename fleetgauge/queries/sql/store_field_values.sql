WITH points AS (
    SELECT 'sensor_raw' AS measurement, * EXCLUDE (write_id, group_name) RENAME (ts_source AS kind)
    FROM (${stored_readings})
    UNION ALL BY NAME SELECT 'quality_event' AS measurement, * EXCLUDE (detail) FROM quality_event
    UNION ALL BY NAME SELECT 'rejected_event' AS measurement, * FROM rejected_event
    UNION ALL BY NAME SELECT 'latency_metrics' AS measurement, * FROM latency_metrics
)
SELECT device_id, measurement, kind AS series_tag, field_name, event_time, field_value
FROM (
    UNPIVOT points ON COLUMNS(* EXCLUDE (device_id, measurement, kind, event_time))
    INTO NAME field_name VALUE field_value
)
