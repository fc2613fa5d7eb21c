WITH levels AS (${stored_levels})
SELECT device_id, window_rule, outlier_method, window_start, ${feature_columns} FROM (${enriched_levels}) GROUP BY ALL
