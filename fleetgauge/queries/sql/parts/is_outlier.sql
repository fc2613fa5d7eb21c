coalesce(x < lo - 1e-9 OR x > hi + 1e-9, false)
