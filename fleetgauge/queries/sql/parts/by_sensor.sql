-- Turns the four sensor columns of the preceding table into rows.
UNPIVOT INCLUDE NULLS (x FOR sensor IN (temperature, humidity, distance_cm, light_lux))
