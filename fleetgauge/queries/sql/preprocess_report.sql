WITH settings AS (SELECT 30 AS seconds), fenced AS (${rolling_iqr_fences}), of_readings AS (
    SELECT device_id, sensor, sum(copies)::BIGINT AS rows_in, sum(copies - 1)::BIGINT AS duplicates_removed,
        count(*) FILTER (out_of_range) AS out_of_range, count(*) - count(x) AS missing_before,
        count(*) FILTER (${is_outlier}) AS outliers, min(lo) AS bound_lo, max(hi) AS bound_hi
    FROM fenced GROUP BY ALL
), of_windows AS (
    SELECT device_id, sensor, count(*) AS windows, count(*) FILTER (n_samples = 0) AS empty_windows,
        count(*) FILTER (NOT complete) AS rows_dropped, count(*) FILTER (complete) AS rows_out,
        count(*) FILTER (imputed) AS imputed,
        min(x) FILTER (complete) AS scaler_min, max(x) FILTER (complete) AS scaler_max,
        avg(x) FILTER (complete) AS scaler_mean, stddev_pop(x) FILTER (complete) AS scaler_std
    FROM (${filled_grid}) GROUP BY ALL
)
SELECT device_id, sensor, rows_in, duplicates_removed, windows, empty_windows, rows_dropped, rows_out, out_of_range,
    missing_before, outliers, bound_lo, bound_hi, imputed, scaler_min, scaler_max, scaler_mean, scaler_std
FROM of_readings JOIN of_windows USING (device_id, sensor)
WHERE rows_in >= 3
