WITH settings AS (SELECT 30 AS seconds),
    fenced AS (SELECT *, NULL::DOUBLE AS lo, NULL::DOUBLE AS hi FROM (${cleaned_values}))
SELECT device_id, window_start, ${sensor_columns}, n_samples, ${imputed_columns}
FROM (${filled_grid}) WHERE complete GROUP BY ALL
