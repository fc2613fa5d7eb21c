WITH levels AS (
    SELECT device_id, sensor, window_start, x AS processed_value,
        stddev_samp(x) OVER (PARTITION BY device_id, sensor) AS s, if(s >= 1e-9, s, 1) AS spread
    FROM (${stored_levels}) WHERE window_rule = '30s' AND outlier_method = 'iqr'
)
SELECT write_id, sensor, device_id, event_time, x AS raw_value, window_start, processed_value, spread
FROM (${stored_readings}) ${by_sensor}
JOIN levels USING (device_id, sensor)
WHERE isfinite(x) AND abs(epoch_us(event_time) - epoch_us(window_start)) <= 300000000
QUALIFY row_number() OVER (
    PARTITION BY write_id, sensor ORDER BY abs(epoch_us(event_time) - epoch_us(window_start)), window_start DESC
) = 1 AND abs(x - processed_value) > 3 * spread + 1 + 1e-9
