PIVOT field_values
ON field_name IN (
    'seq', 'uptime_s', 'temperature', 'humidity', 'distance_cm', 'light_lux', 'rssi', 'net_latency_ms', 'proc_latency_ms',
    'event_count', 'lost', 'write_ms', 'proc_ms', 'net_ms', 'clock_net_ms', 'clock_skew_ms', 'e2e_ms', 'rtt_ms'
)
USING first(field_value)
GROUP BY device_id, measurement, series_tag, event_time
