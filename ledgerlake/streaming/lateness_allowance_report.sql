WITH events AS (
    SELECT *, max(event_time) OVER (ORDER BY batch_num RANGE BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING) AS newest
    FROM ${timed_events}
    WHERE batch_num IS NOT NULL AND event_time IS NOT NULL
)
SELECT allowed_minutes, (SELECT count(*) FROM events) AS total_events, count(event_time) AS late_events,
    round(10000 * count(event_time) / nullif((SELECT count(*) FROM events), 0)) / 100 AS late_pct,
    coalesce(sum(amount_usd::DECIMAL(24, 4)), 0)::DOUBLE AS late_volume_usd
FROM unnest([10, 60, 360, 1440, 2880]) candidates(allowed_minutes)
LEFT JOIN events ON event_time + to_minutes(allowed_minutes) < newest
GROUP BY allowed_minutes
