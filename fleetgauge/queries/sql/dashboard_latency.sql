WITH skews AS (
    SELECT device_id,
        last(clock_skew_ms ORDER BY event_time, clock_skew_ms) FILTER (isfinite(clock_skew_ms)) / 1000 AS last_skew_s
    FROM latency_metrics GROUP BY ALL
)
SELECT device_id, count(ms) AS n, avg(ms) AS mean_ms, quantile_cont(ms, 0.5) AS p50_ms,
    quantile_cont(ms, 0.95) AS p95_ms, max(ms) AS max_ms, last_skew_s
FROM skews LEFT JOIN (SELECT * FROM (${latency_values}) WHERE component = 'e2e_ms') USING (device_id)
GROUP BY ALL
