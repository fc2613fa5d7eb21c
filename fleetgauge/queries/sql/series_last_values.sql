SELECT device_id, measurement, series_tag, field_name, max(event_time) AS last_time,
    arg_max(field_value, event_time) AS last_value
FROM field_values GROUP BY ALL
