WITH settings AS (SELECT 30 AS seconds, '30s' AS window_rule, 'iqr' AS outlier_method, 1 AS min_rows),
    fenced AS (${global_iqr_fences})
SELECT * FROM (${prepared_windows})
