SELECT device_id, window_rule, window_start, ${sensor_columns}, n_samples
FROM (
    SELECT device_id, sensor, window_rule,
        to_timestamp(epoch_us(event_time) // (seconds * 1000000) * seconds) AS window_start,
        avg(x) AS x, count(*) AS n_samples
    FROM (
        SELECT *, unnest(['10s', '30s', '1min', '5min']) AS window_rule, unnest([10, 30, 60, 300]) AS seconds
        FROM (${cleaned_values})
    )
    GROUP BY ALL
)
GROUP BY ALL
