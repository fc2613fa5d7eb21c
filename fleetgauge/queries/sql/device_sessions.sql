WITH silences AS (
    SELECT *, (epoch_us(event_time) - epoch_us(lag(event_time) OVER (PARTITION BY device_id ORDER BY event_time))) / 1e6 AS silence
    FROM (SELECT DISTINCT device_id, event_time FROM sensor_raw)
), numbered AS (
    SELECT *, 1 + count(*) FILTER (silence >= 30) OVER (PARTITION BY device_id ORDER BY event_time) AS session_no FROM silences
)
SELECT device_id, session_no, min(event_time) AS first_time, max(event_time) AS last_time, count(*) AS readings,
    max(silence) FILTER (silence >= 30) AS silence_before_s
FROM numbered GROUP BY ALL
