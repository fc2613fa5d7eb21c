WITH means AS (
    SELECT device_id, measurement, series_tag, field_name, epoch_us(event_time) // 10000000 AS slot,
        count(*) AS n, avg(field_value) AS mean_value
    FROM (SELECT DISTINCT * FROM field_values WHERE isfinite(field_value)) GROUP BY ALL
), slots AS (
    SELECT device_id, measurement, series_tag, field_name, unnest(generate_series(min(slot), max(slot))) AS slot
    FROM means GROUP BY device_id, measurement, series_tag, field_name
)
SELECT device_id, measurement, series_tag, field_name, to_timestamp((slot + 1) * 10) AS window_stop,
    coalesce(n, 0) AS n, mean_value
FROM slots LEFT JOIN means USING (device_id, measurement, series_tag, field_name, slot)
