-- Four rows per stored window: the value x, null unless it is finite.
SELECT * REPLACE (CASE WHEN isfinite(x) THEN x END AS x) FROM sensor_processed ${by_sensor}
