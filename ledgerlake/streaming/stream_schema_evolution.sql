SELECT * EXCLUDE (source_file, raw_line, reason),
    try_strptime(event_ts, ['%Y-%m-%dT%H:%M:%S', '%Y-%m-%dT%H:%M:%S.%fZ']) AS event_time
FROM ${landed_events}
WHERE reason IS NULL
