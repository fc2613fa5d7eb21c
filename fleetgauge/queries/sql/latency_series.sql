SELECT event_time, device_id, ms AS e2e_ms FROM (${latency_values}) WHERE component = 'e2e_ms' ORDER BY ALL
