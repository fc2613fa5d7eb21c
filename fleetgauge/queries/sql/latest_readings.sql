SELECT device_id, (row_number() OVER (PARTITION BY device_id ORDER BY event_time DESC, write_id DESC))::INT AS recency,
    event_time, timezone('Asia/Ho_Chi_Minh', event_time) AS local_time, seq,
    ${measurements}, if(isnan(net_latency_ms), NULL, net_latency_ms) AS net_latency_ms
FROM (${stored_readings})
QUALIFY recency <= 20
