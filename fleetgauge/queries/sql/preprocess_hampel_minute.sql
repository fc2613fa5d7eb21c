WITH settings AS (SELECT 60 AS seconds, '1min' AS window_rule, 'zscore' AS outlier_method, 3 AS min_rows),
    fenced AS (${hampel_fences})
SELECT * FROM (${prepared_windows})
