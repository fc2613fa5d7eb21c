-- Cleaned values with fences from the median and median deviation of the 15 readings around them.
SELECT *,
    CASE WHEN enough THEN m - 3 * greatest(1.4826 * mad, spread_floor) END AS lo,
    CASE WHEN enough THEN m + 3 * greatest(1.4826 * mad, spread_floor) END AS hi
FROM (
    SELECT *, median(abs(x - m)) OVER distances AS mad,
        count(x - m) OVER distances >= 3 AND count(x) OVER (PARTITION BY device_id, sensor) >= 4 AS enough
    FROM (
        SELECT *, CASE WHEN count(x) OVER frame >= 3 THEN median(x) OVER frame END AS m
        FROM (${cleaned_values})
        WINDOW frame AS (PARTITION BY device_id, sensor ORDER BY event_time ROWS BETWEEN 7 PRECEDING AND 7 FOLLOWING)
    )
    WINDOW distances AS (PARTITION BY device_id, sensor ORDER BY event_time ROWS BETWEEN 7 PRECEDING AND 7 FOLLOWING)
)
