SELECT device_id, component, count(*) AS n, avg(ms) AS mean_ms, median(ms) AS p50_ms, max(ms) AS max_ms
FROM (${latency_values}) GROUP BY ALL
