SELECT measurement, count(DISTINCT (device_id, series_tag, field_name, event_time)) AS n_values,
    count(DISTINCT (device_id, series_tag, event_time)) AS n_points,
    count(DISTINCT (device_id, series_tag, field_name)) AS n_series
FROM field_values GROUP BY ALL
