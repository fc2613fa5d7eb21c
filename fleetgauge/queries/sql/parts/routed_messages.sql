-- Messages with the route and the device that their topic names.
SELECT *,
    coalesce(nullif(regexp_extract(topic, '/(telemetry|status|pong)\z', 1), ''), 'ignored') AS route,
    nullif(regexp_extract(topic, '^(?:[^/]*/){3}([^/]*)/', 1), '') AS topic_device
FROM broker_messages
