-- Each sensor's measuring range and spread floor.
SELECT sensor, low::DOUBLE AS low, high::DOUBLE AS high, spread_floor::DOUBLE AS spread_floor
FROM (VALUES
    ('temperature', -40, 80, 0.5),
    ('humidity', 0, 100, 1),
    ('distance_cm', 2, 400, 2),
    ('light_lux', 0, 100000, 20)
) AS limits(sensor, low, high, spread_floor)
