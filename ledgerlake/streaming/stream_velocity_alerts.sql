WITH periods AS (
    SELECT DISTINCT event_id, customer_id, event_time,
        time_bucket(INTERVAL 5 MINUTES, event_time) - unnest([INTERVAL 0 MINUTES, INTERVAL 5 MINUTES]) AS window_start
    FROM ${timed_events}
    WHERE event_id IS NOT NULL AND customer_id IS NOT NULL AND event_time IS NOT NULL
)
SELECT customer_id, window_start, window_start + INTERVAL 10 MINUTES AS window_end, count(*) AS event_count,
    min(event_time) AS first_event_time, max(event_time) AS last_event_time
FROM periods
GROUP BY ALL
HAVING count(*) >= 5
