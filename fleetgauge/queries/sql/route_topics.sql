SELECT route, coalesce(topic_device, 'unknown') AS device_id, count(*) AS messages,
    sum(octet_length(payload))::BIGINT AS payload_bytes, min(recv_ms) AS first_recv_ms, max(recv_ms) AS last_recv_ms
FROM (${routed_messages}) GROUP BY ALL
