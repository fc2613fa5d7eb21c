SELECT *, (row_number() OVER (PARTITION BY device_id, window_rule, outlier_method ORDER BY window_start DESC))::INT AS recency
FROM sensor_processed QUALIFY recency <= 50
