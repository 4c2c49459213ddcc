WITH events AS (SELECT * FROM ${timed_events})
SELECT DISTINCT f.event_id AS failed_event_id, f.event_time AS failed_time, r.event_id AS retry_event_id,
    r.event_time AS retry_time, customer_id, product_id, currency, amount
FROM events f
JOIN events r USING (customer_id, product_id, currency, amount)
WHERE f.is_failed = 1 AND r.is_completed = 1 AND f.event_id <> r.event_id
    AND r.event_time BETWEEN f.event_time AND f.event_time + INTERVAL 600 SECONDS
