WITH recent AS (
    SELECT * FROM sensor_raw
    WHERE epoch_us(event_time) >= (SELECT (epoch_us(max(event_time)) - 3600000000) // 30000000 * 30000000 FROM sensor_raw)
), fresh AS (
    WITH sensor_raw AS (SELECT * FROM recent) SELECT * FROM (${preprocess_store})
)
SELECT *, true AS rewritten FROM fresh
UNION ALL BY NAME
SELECT *, false AS rewritten FROM sensor_processed ANTI JOIN fresh USING (device_id, window_rule, outlier_method, window_start)
