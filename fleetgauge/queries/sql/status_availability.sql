WITH states AS (
    SELECT device_id, event_time, substr(kind, 8) AS state, lag(kind) OVER in_order AS previous,
        (epoch_us(coalesce(lead(event_time) OVER in_order, (SELECT max(event_time) FROM quality_event)))
            - epoch_us(event_time)) / 1e6 AS duration
    FROM quality_event WHERE kind IN ('status_online', 'status_offline')
    WINDOW in_order AS (PARTITION BY device_id ORDER BY event_time, kind)
)
SELECT device_id, sum(if(state = 'online', duration, 0)) AS online_s, sum(if(state = 'offline', duration, 0)) AS offline_s,
    online_s / nullif(online_s + offline_s, 0) AS availability,
    count(*) FILTER (state = 'offline' AND previous = 'status_online') AS disconnects,
    last(state ORDER BY event_time, state) AS last_state
FROM states GROUP BY device_id
