WITH RECURSIVE links AS (SELECT * FROM ${device_links}),
customers AS (
    SELECT customer_id, sum(is_suspicious) AS alerts FROM ${stream_silver_events} WHERE customer_id IS NOT NULL GROUP BY ALL
),
reached AS (
    SELECT customer_id, customer_id AS start FROM customers
    UNION
    SELECT target, start FROM reached JOIN links ON source = customer_id AND start < target
),
rings AS (SELECT customer_id, min(start) AS ring_id FROM reached GROUP BY ALL)
SELECT customer_id, ring_id, count(*) OVER ring AS ring_size, (sum(alerts) OVER ring)::BIGINT AS ring_alerts
FROM rings
JOIN customers USING (customer_id)
WINDOW ring AS (PARTITION BY ring_id)
