WITH hours AS (
    SELECT device_id, to_timestamp(epoch_us(event_time) // 3600000000 * 3600) AS hour_start,
        count(write_id) AS "stored", coalesce(sum(lost), 0)::BIGINT AS lost,
        count(*) FILTER (kind = 'duplicate') AS duplicates, count(*) FILTER (kind = 'restart') AS restarts,
        count(refusal) AS rejected, quantile_cont(e2e_ms, 0.95) FILTER (isfinite(e2e_ms)) AS e2e_p95_ms
    FROM (
        SELECT device_id, event_time, write_id FROM (${stored_readings})
        UNION ALL BY NAME SELECT device_id, event_time, kind, lost FROM quality_event
        UNION ALL BY NAME SELECT device_id, event_time, kind AS refusal FROM rejected_event
        UNION ALL BY NAME SELECT device_id, event_time, e2e_ms FROM latency_metrics
    )
    GROUP BY ALL
)
SELECT * EXCLUDE (e2e_p95_ms), 100 * lost / greatest("stored" + lost, 1) AS loss_pct, e2e_p95_ms FROM hours
