SELECT *, CASE WHEN total_volume > 100000 THEN 'HIGH' WHEN total_volume > 50000 THEN 'MEDIUM' ELSE 'LOW' END AS risk_level
FROM (
    SELECT customer_id, count(*) AS total_events, sum(amount_usd::DECIMAL(24, 4))::DOUBLE AS total_volume,
        sum(is_suspicious)::BIGINT AS suspicious_count, max(event_time) AS last_event_time
    FROM ${timed_events}
    WHERE customer_id IS NOT NULL
    GROUP BY ALL
)
