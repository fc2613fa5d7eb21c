-- The values of `levels` with their features and scaled forms.
SELECT *, avg(x) OVER frame AS rollmean,
    CASE WHEN count(x) OVER series > 0 THEN coalesce(stddev_samp(x) OVER frame, 0) END AS rollstd,
    CASE WHEN count(x) OVER series > 0 THEN coalesce(x - lag(x) OVER frame, 0) END AS delta,
    CASE
        WHEN sensor = 'temperature' THEN 17.62 * x / nullif(243.12 + x, 0)
        WHEN sensor = 'humidity' AND x IS NOT NULL THEN ln(greatest(x, 1) / 100)
    END AS magnus_term,
    max(x) OVER series - min(x) OVER series AS extent,
    CASE WHEN extent < 1e-9 THEN x - x ELSE (x - min(x) OVER series) / extent END AS minmax,
    CASE WHEN extent < 1e-9 THEN x - x ELSE (x - avg(x) OVER series) / stddev_pop(x) OVER series END AS z
FROM levels
WINDOW series AS (PARTITION BY device_id, window_rule, outlier_method, sensor),
    frame AS (PARTITION BY device_id, window_rule, outlier_method, sensor ORDER BY window_start ROWS 4 PRECEDING)
