-- One row per finite latency value.
SELECT device_id, event_time, component, ms
FROM latency_metrics UNPIVOT (ms FOR component IN (rtt_ms, net_ms, proc_ms, write_ms, e2e_ms))
WHERE isfinite(ms)
