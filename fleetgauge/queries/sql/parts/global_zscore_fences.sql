-- Cleaned values with fences three deviations around the mean of the whole series.
SELECT *, CASE WHEN n >= 4 THEN m - 3 * s END AS lo, CASE WHEN n >= 4 THEN m + 3 * s END AS hi
FROM (
    SELECT *, count(x) OVER series AS n, avg(x) OVER series AS m, greatest(stddev_pop(x) OVER series, spread_floor) AS s
    FROM (${cleaned_values})
    WINDOW series AS (PARTITION BY device_id, sensor)
)
