-- The verdict on every non-null value of `fenced`.
SELECT device_id, event_time, sensor, x AS sensor_value, lo, hi, ${is_outlier} AS is_outlier
FROM fenced WHERE x IS NOT NULL
