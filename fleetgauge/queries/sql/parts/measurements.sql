-- A reading's measurements, with null for NaN.
if(isnan(temperature), NULL, temperature) AS temperature,
if(isnan(humidity), NULL, humidity) AS humidity,
if(isnan(distance_cm), NULL, distance_cm) AS distance_cm,
if(isnan(light_lux), NULL, light_lux) AS light_lux,
if(isnan(rssi), NULL, rssi) AS rssi
