SELECT device_id, window_rule, outlier_method, count(*) AS windows, sum(n_samples)::BIGINT AS n_samples,
    sum(n_outliers)::BIGINT AS n_outliers, min(window_start) AS first_window, max(window_start) AS last_window
FROM sensor_processed GROUP BY ALL
