-- The grid with short gaps filled, and whether each window is complete afterwards.
WITH anchored AS (
    SELECT *, count(x) OVER (PARTITION BY device_id, sensor) > 0 AS needed,
        arg_max(x, slot) OVER behind AS p, slot - max(slot) FILTER (x IS NOT NULL) OVER behind AS j,
        arg_min(x, slot) OVER ahead AS n, min(slot) FILTER (x IS NOT NULL) OVER ahead - slot AS g
    FROM (${window_grid})
    WINDOW behind AS (PARTITION BY device_id, sensor ORDER BY slot),
        ahead AS (PARTITION BY device_id, sensor ORDER BY slot DESC)
), estimated AS (
    SELECT *, CASE
        WHEN x IS NOT NULL THEN x
        WHEN p IS NOT NULL AND n IS NOT NULL AND j <= 4 THEN p + (n - p) * least(j, 3) / (j + g)
        WHEN n IS NULL AND j = 1 THEN p
        WHEN g = 1 THEN n
    END AS estimate
    FROM anchored
)
SELECT device_id, sensor, window_start, estimate AS x, n_samples, n_outliers,
    estimated.x IS NULL AND estimate IS NOT NULL AS imputed,
    coalesce(bool_and(estimate IS NOT NULL) FILTER (needed) OVER (PARTITION BY device_id, slot), false) AS complete
FROM estimated
