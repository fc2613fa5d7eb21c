SELECT component, count(*) AS n, min(ms) AS min_ms, avg(ms) AS mean_ms, quantile_cont(ms, 0.5) AS p50_ms,
    quantile_cont(ms, 0.95) AS p95_ms, quantile_cont(ms, 0.99) AS p99_ms, max(ms) AS max_ms, stddev_samp(ms) AS std_ms
FROM (${latency_values}) GROUP BY ALL
