SELECT table_name, to_timestamp(epoch_us(moment) // 86400000000 * 86400) AS day_start,
    count(*) FILTER (kept) AS rows_kept, count(*) FILTER (NOT kept) AS rows_expired
FROM (
    SELECT *, moment >= (SELECT max(event_time) FROM sensor_raw)
        - to_hours(24 * if(table_name = 'sensor_processed', 30, 7)) AS kept
    FROM (${all_stored_rows})
)
GROUP BY ALL
