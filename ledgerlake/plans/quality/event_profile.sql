SELECT batch_num, count(*) AS row_count, count(DISTINCT event_id) AS distinct_events,
    count(*) FILTER (risk_flag = 1) AS flagged_count, count(*) FILTER (upper(status) = 'FAILED') AS failed_count,
    count(*) - count(event_id || customer_id) AS missing_id_count, min(event_time) AS first_event_time,
    max(event_time) AS last_event_time
FROM ${timed_events}
GROUP BY ALL
