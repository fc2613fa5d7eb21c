WITH scalers AS (
    SELECT device_id, sensor, min(x) AS least_x, max(x) - min(x) AS extent, avg(x) AS m, stddev_pop(x) AS s
    FROM (${stored_levels}) WHERE window_rule = '30s' AND outlier_method = 'iqr' GROUP BY ALL
)
SELECT device_id, event_time, sensor, x AS sensor_value,
    (x - least_x) / if(extent < 1e-9, 1, extent) AS minmax, (x - m) / if(extent < 1e-9, 1, s) AS z
FROM (${cleaned_values}) LEFT JOIN scalers USING (device_id, sensor)
WHERE x IS NOT NULL
