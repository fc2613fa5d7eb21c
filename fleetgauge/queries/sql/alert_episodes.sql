WITH judged AS (
    SELECT *, ${in_alert} AS alert FROM (${cleaned_values}) WHERE x IS NOT NULL
), with_end AS (
    SELECT *, min(event_time) FILTER (NOT alert) OVER (PARTITION BY device_id, sensor ORDER BY event_time DESC) AS cleared_time
    FROM judged
)
SELECT device_id, sensor, min(event_time) AS start_time, max(event_time) AS last_time, count(*) AS n_values,
    if(sensor = 'temperature', max(x), min(x)) AS worst_value, cleared_time
FROM with_end WHERE alert GROUP BY device_id, sensor, cleared_time
