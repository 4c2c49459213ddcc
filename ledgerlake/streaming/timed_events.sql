-- Scored events with their event time, or null where it is unreadable.
SELECT *, try_strptime(event_ts, ['%Y-%m-%dT%H:%M:%S', '%Y-%m-%dT%H:%M:%S.%fZ']) AS event_time
FROM ${stream_silver_events}
