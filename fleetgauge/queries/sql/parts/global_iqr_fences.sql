-- Cleaned values with quartile fences from the whole series.
SELECT *,
    CASE WHEN n >= 4 THEN q1 - 1.5 * greatest(q3 - q1, spread_floor) END AS lo,
    CASE WHEN n >= 4 THEN q3 + 1.5 * greatest(q3 - q1, spread_floor) END AS hi
FROM (
    SELECT *, count(x) OVER series AS n, quantile_cont(x, 0.25) OVER series AS q1, quantile_cont(x, 0.75) OVER series AS q3
    FROM (${cleaned_values})
    WINDOW series AS (PARTITION BY device_id, sensor)
)
