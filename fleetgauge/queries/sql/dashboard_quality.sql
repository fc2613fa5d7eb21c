WITH totals AS (
    SELECT device_id, "stored", coalesce(sum(lost), 0)::BIGINT AS lost,
        coalesce(sum(occurrences) FILTER (kind = 'duplicate'), 0)::BIGINT AS duplicates,
        coalesce(sum(occurrences) FILTER (kind NOT IN (
            'duplicate', 'gap', 'restart', 'out_of_order', 'field_dropped', 'status_online', 'status_offline'
        )), 0)::BIGINT AS rejected
    FROM (SELECT device_id, count(*) AS "stored" FROM (${stored_readings}) GROUP BY ALL)
    LEFT JOIN (${quality_by_kind}) USING (device_id)
    GROUP BY ALL
)
SELECT device_id, "stored", lost, 100 * lost / greatest("stored" + lost, 1) AS loss_pct, duplicates, rejected FROM totals
