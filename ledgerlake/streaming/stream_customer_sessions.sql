WITH marked AS (
    SELECT *,
        if(event_time <= lag(event_time) OVER (PARTITION BY customer_id ORDER BY event_time) + INTERVAL 30 MINUTES,
            NULL, event_time) AS opened
    FROM ${timed_events}
    WHERE customer_id IS NOT NULL AND event_time IS NOT NULL
)
SELECT customer_id, session_start, max(event_time) AS last_event_time, count(*) AS event_count,
    sum(amount_usd::DECIMAL(24, 4))::DOUBLE AS volume_usd, sum(is_failed)::BIGINT AS failed_count,
    sum(is_suspicious)::BIGINT AS suspicious_count
FROM (SELECT *, max(opened) OVER (PARTITION BY customer_id ORDER BY event_time) AS session_start FROM marked)
GROUP BY ALL
