SELECT event_id, customer_id, amount_usd, batch_num, event_time, newest_before,
    (epoch_us(newest_before) - epoch_us(event_time)) // 1000000 AS seconds_behind,
    (date_trunc('hour', event_time) + INTERVAL 70 MINUTES <= newest_before)::INT AS hour_closed
FROM (
    SELECT *, max(event_time) OVER (ORDER BY batch_num RANGE BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING) AS newest_before
    FROM ${timed_events}
    WHERE batch_num IS NOT NULL
)
WHERE event_time + INTERVAL 10 MINUTES < newest_before
