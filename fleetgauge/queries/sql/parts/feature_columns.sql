-- A window's features as columns.
max(rollmean) FILTER (sensor = 'temperature') AS temperature_rollmean,
max(rollstd) FILTER (sensor = 'temperature') AS temperature_rollstd,
max(delta) FILTER (sensor = 'temperature') AS temperature_delta,
max(rollmean) FILTER (sensor = 'humidity') AS humidity_rollmean,
max(rollstd) FILTER (sensor = 'humidity') AS humidity_rollstd,
max(delta) FILTER (sensor = 'humidity') AS humidity_delta,
max(rollmean) FILTER (sensor = 'distance_cm') AS distance_cm_rollmean,
max(rollstd) FILTER (sensor = 'distance_cm') AS distance_cm_rollstd,
max(delta) FILTER (sensor = 'distance_cm') AS distance_cm_delta,
max(rollmean) FILTER (sensor = 'light_lux') AS light_lux_rollmean,
max(rollstd) FILTER (sensor = 'light_lux') AS light_lux_rollstd,
max(delta) FILTER (sensor = 'light_lux') AS light_lux_delta,
CASE WHEN count(magnus_term) = 2 THEN 243.12 * sum(magnus_term) / nullif(17.62 - sum(magnus_term), 0) END AS dew_point
