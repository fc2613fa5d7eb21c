SELECT row_number() OVER (ORDER BY event_time, measurement, device_id, kind, event_count, lost NULLS FIRST) AS feed_position, *
FROM (${all_events})
