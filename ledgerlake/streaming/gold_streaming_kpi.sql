SELECT *, round(10000 * completed_count / nullif(total_events, 0)) / 100 AS success_rate,
    round(10000 * suspicious_count / nullif(total_events, 0)) / 100 AS flag_rate
FROM (
    SELECT date_trunc('hour', event_time) AS window_start, date_trunc('hour', event_time) + INTERVAL 1 HOUR AS window_end,
        currency, channel, alert_severity, count(event_id) AS total_events,
        sum(amount_usd::DECIMAL(24, 4))::DOUBLE AS total_volume_usd, avg(amount_usd::DECIMAL(24, 4)) AS avg_amount_usd,
        sum(is_suspicious)::BIGINT AS suspicious_count, sum(is_completed)::BIGINT AS completed_count,
        sum(is_failed)::BIGINT AS failed_count
    FROM ${timed_events}
    WHERE event_time IS NOT NULL
    GROUP BY ALL
)
