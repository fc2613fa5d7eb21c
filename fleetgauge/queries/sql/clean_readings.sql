SELECT device_id, event_time, write_id, ${sensor_columns},
    count(*) FILTER (out_of_range)::INT AS out_of_range, copies - 1 AS duplicates_removed
FROM (${cleaned_values})
GROUP BY device_id, event_time, write_id, copies
