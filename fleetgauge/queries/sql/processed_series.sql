WITH recent AS (
    SELECT * FROM (${preprocess_store})
    WHERE window_start BETWEEN (SELECT max(event_time) - INTERVAL 30 MINUTE FROM sensor_raw)
        AND (SELECT max(event_time) FROM sensor_raw)
)
SELECT device_id, sensor, window_start, timezone('Asia/Ho_Chi_Minh', window_start) AS local_time,
    sensor_value, rollmean, delta, minmax
FROM recent, LATERAL (VALUES
    ('temperature', temperature, temperature_rollmean, temperature_delta, temperature_minmax),
    ('humidity', humidity, humidity_rollmean, humidity_delta, humidity_minmax),
    ('distance_cm', distance_cm, distance_cm_rollmean, distance_cm_delta, distance_cm_minmax),
    ('light_lux', light_lux, light_lux_rollmean, light_lux_delta, light_lux_minmax)
) AS series (sensor, sensor_value, rollmean, delta, minmax)
WHERE sensor_value IS NOT NULL
