-- Quality events and refusals together.
SELECT 'quality_event' AS measurement, device_id, kind, event_time, event_count, lost FROM quality_event
UNION ALL
SELECT 'rejected_event', device_id, kind, event_time, event_count, NULL FROM rejected_event
