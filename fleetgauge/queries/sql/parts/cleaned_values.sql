-- Four rows per device and time, from the first write: the value x, null if it is impossible.
SELECT device_id, event_time, write_id, copies, sensor, spread_floor,
    CASE WHEN x BETWEEN low AND high THEN x END AS x,
    coalesce(NOT isnan(x) AND x NOT BETWEEN low AND high, false) AS out_of_range
FROM (
    SELECT *, count(*) OVER (PARTITION BY device_id, event_time) AS copies FROM sensor_raw
    QUALIFY row_number() OVER (PARTITION BY device_id, event_time ORDER BY write_id) = 1
) ${by_sensor}
JOIN (${sensor_limits}) USING (sensor)
