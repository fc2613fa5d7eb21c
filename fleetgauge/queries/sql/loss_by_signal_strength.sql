WITH banded AS (
    SELECT device_id, event_time, write_id, (floor(rssi / 10) * 10)::INT AS rssi_band
    FROM (${stored_readings}) WHERE rssi BETWEEN -120 AND 0
), reported AS (
    SELECT device_id, event_time, arg_max(rssi_band, write_id) AS rssi_band FROM banded GROUP BY ALL
), losses AS (
    SELECT rssi_band, count(*) AS n_gaps, sum(lost)::BIGINT AS n_lost
    FROM (SELECT * FROM quality_event WHERE kind = 'gap') ASOF JOIN reported USING (device_id, event_time)
    GROUP BY ALL
)
SELECT rssi_band, readings, coalesce(n_gaps, 0) AS gaps, coalesce(n_lost, 0) AS lost,
    100 * lost / greatest(readings + lost, 1) AS loss_pct
FROM (SELECT rssi_band, count(*) AS readings FROM banded GROUP BY ALL) LEFT JOIN losses USING (rssi_band)
