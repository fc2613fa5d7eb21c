SELECT to_timestamp(epoch_us(event_time) // 60000000 * 60) AS minute_start, count(*) AS n,
    count(DISTINCT device_id) AS devices, avg(ms) AS mean_ms, quantile_cont(ms, 0.5) AS p50_ms,
    quantile_cont(ms, 0.95) AS p95_ms, max(ms) AS max_ms
FROM (${latency_values}) WHERE component = 'e2e_ms' GROUP BY ALL
