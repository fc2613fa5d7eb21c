-- Cleaned values with quartile fences from the 15 readings around them.
SELECT *,
    CASE WHEN enough THEN q1 - 1.5 * greatest(q3 - q1, spread_floor) END AS lo,
    CASE WHEN enough THEN q3 + 1.5 * greatest(q3 - q1, spread_floor) END AS hi
FROM (
    SELECT *, quantile_cont(x, 0.25) OVER frame AS q1, quantile_cont(x, 0.75) OVER frame AS q3,
        count(x) OVER frame >= 3 AND count(x) OVER (PARTITION BY device_id, sensor) >= 4 AS enough
    FROM (${cleaned_values})
    WINDOW frame AS (PARTITION BY device_id, sensor ORDER BY event_time ROWS BETWEEN 7 PRECEDING AND 7 FOLLOWING)
)
