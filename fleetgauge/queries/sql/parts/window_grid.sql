-- The means of `fenced` without its outliers, on every window of `settings.seconds` from a device's first to its last.
WITH means AS (
    SELECT device_id, sensor, seconds, epoch_us(event_time) // (seconds * 1000000) AS slot,
        avg(x) FILTER (NOT ${is_outlier}) AS x, count(*) AS n_samples, count(*) FILTER (${is_outlier}) AS n_outliers
    FROM (SELECT *, (SELECT seconds::BIGINT FROM settings) AS seconds FROM fenced)
    GROUP BY device_id, sensor, seconds, slot
), slots AS (
    SELECT device_id, sensor, seconds, unnest(generate_series(min(slot), max(slot))) AS slot
    FROM means GROUP BY device_id, sensor, seconds
)
SELECT device_id, sensor, slot, to_timestamp(slot * seconds) AS window_start, x,
    coalesce(n_samples, 0) AS n_samples, coalesce(n_outliers, 0) AS n_outliers
FROM slots LEFT JOIN means USING (device_id, sensor, seconds, slot)
