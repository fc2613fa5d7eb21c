-- Turns the rows of a group back into four sensor columns.
max(x) FILTER (sensor = 'temperature') AS temperature,
max(x) FILTER (sensor = 'humidity') AS humidity,
max(x) FILTER (sensor = 'distance_cm') AS distance_cm,
max(x) FILTER (sensor = 'light_lux') AS light_lux
