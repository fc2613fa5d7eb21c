SELECT to_timestamp(epoch_us(event_time) // 300000000 * 300) AS window_start, measurement, kind,
    count(*) AS occurrences, sum(event_count)::BIGINT AS event_count, coalesce(sum(lost), 0)::BIGINT AS lost
FROM (${all_events}) GROUP BY ALL
