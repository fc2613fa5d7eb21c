SELECT devices.device_id, kind, count(*) AS occurrences, coalesce(sum(lost), 0)::BIGINT AS lost
FROM (SELECT DISTINCT device_id, unnest([device_id, 'unknown']) AS origin FROM sensor_raw) AS devices
JOIN (${all_events}) AS events ON events.device_id = origin
GROUP BY ALL
