SELECT * FROM ${gold_streaming_kpi}
WHERE window_end + INTERVAL 10 MINUTES <= (SELECT max(event_time) FROM ${timed_events})
