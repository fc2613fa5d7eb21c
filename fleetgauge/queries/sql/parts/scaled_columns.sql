-- A window's scaled values as columns.
max(minmax) FILTER (sensor = 'temperature') AS temperature_minmax,
max(z) FILTER (sensor = 'temperature') AS temperature_z,
max(minmax) FILTER (sensor = 'humidity') AS humidity_minmax,
max(z) FILTER (sensor = 'humidity') AS humidity_z,
max(minmax) FILTER (sensor = 'distance_cm') AS distance_cm_minmax,
max(z) FILTER (sensor = 'distance_cm') AS distance_cm_z,
max(minmax) FILTER (sensor = 'light_lux') AS light_lux_minmax,
max(z) FILTER (sensor = 'light_lux') AS light_lux_z
