-- Which sensors of a window were filled.
bool_or(imputed AND sensor = 'temperature') AS temperature_imputed,
bool_or(imputed AND sensor = 'humidity') AS humidity_imputed,
bool_or(imputed AND sensor = 'distance_cm') AS distance_cm_imputed,
bool_or(imputed AND sensor = 'light_lux') AS light_lux_imputed
