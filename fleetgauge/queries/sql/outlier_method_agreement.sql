SELECT sensor, a.is_outlier AS global_iqr, b.is_outlier AS global_zscore, c.is_outlier AS rolling_iqr,
    d.is_outlier AS hampel, count(*) AS n_values, count(DISTINCT device_id) AS devices
FROM (${outliers_global_iqr}) AS a
JOIN (${outliers_global_zscore}) AS b USING (device_id, event_time, sensor)
JOIN (${outliers_rolling_iqr}) AS c USING (device_id, event_time, sensor)
JOIN (${outliers_hampel}) AS d USING (device_id, event_time, sensor)
GROUP BY ALL
