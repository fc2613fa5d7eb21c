SELECT table_name, count(*) FILTER (NOT kept) AS rows_deleted, count(*) FILTER (kept) AS rows_left,
    count(DISTINCT device_id) FILTER (kept) AS devices_left,
    min(moment) FILTER (kept) AS first_time, max(moment) FILTER (kept) AS last_time
FROM unnest(['sensor_raw', 'quality_event', 'rejected_event', 'latency_metrics', 'sensor_processed']) AS names(table_name)
LEFT JOIN (
    SELECT *, moment < TIMESTAMPTZ '2025-03-04 10:20:00+00' OR moment >= TIMESTAMPTZ '2025-03-11 10:10:00+00' AS kept
    FROM (${all_stored_rows})
) USING (table_name)
GROUP BY ALL
