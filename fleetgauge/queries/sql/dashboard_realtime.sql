WITH last_values AS (
    SELECT device_id, ${sensor_columns}
    FROM (SELECT device_id, sensor, last_value AS x FROM (${latest_value_deltas})) GROUP BY ALL
), last_readings AS (
    SELECT device_id, event_time AS last_time, seq, rssi,
        (epoch_us(max(event_time) OVER ()) - epoch_us(event_time)) / 1e6 AS age_s
    FROM (${stored_readings})
    QUALIFY row_number() OVER (PARTITION BY device_id ORDER BY event_time DESC, write_id DESC) = 1
)
SELECT device_id, last_time, age_s, age_s < 30 AS online,
    if(age_s < 120, round_even(age_s, 0)::BIGINT || ' s', round_even(age_s / 60, 0)::BIGINT || ' min') AS age_text,
    seq, rssi, temperature, humidity, distance_cm, light_lux,
    (temperature > 35) IS TRUE AS too_hot, (humidity < 30) IS TRUE AS too_dry, (distance_cm < 20) IS TRUE AS too_close
FROM last_readings LEFT JOIN last_values USING (device_id)
