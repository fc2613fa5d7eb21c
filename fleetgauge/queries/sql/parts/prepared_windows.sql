-- The chain from `fenced` onwards, under `settings`.
WITH levels AS (
    SELECT *, (SELECT window_rule FROM settings) AS window_rule, (SELECT outlier_method FROM settings) AS outlier_method
    FROM (${filled_grid})
    WHERE complete AND device_id IN (
        SELECT device_id FROM sensor_raw GROUP BY device_id HAVING count(*) >= (SELECT min_rows FROM settings)
    )
)
SELECT device_id, window_rule, outlier_method, window_start, ${sensor_columns},
    max(n_samples) AS n_samples, sum(n_outliers)::BIGINT AS n_outliers,
    ${imputed_columns}, ${feature_columns}, ${scaled_columns}
FROM (${enriched_levels})
GROUP BY device_id, window_rule, outlier_method, window_start
