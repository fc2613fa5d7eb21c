SELECT device_id, count(*) AS readings, greatest((epoch_us(max(event_time)) - epoch_us(min(event_time))) / 1e6, 1) AS elapsed_s,
    readings / elapsed_s AS rate_per_s, rate_per_s * 86400 AS rows_per_day, rows_per_day * 7 AS rows_retained,
    rows_retained * 10 AS values_retained
FROM (${stored_readings}) GROUP BY device_id HAVING count(*) > 1
