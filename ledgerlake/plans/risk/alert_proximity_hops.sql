WITH RECURSIVE links AS (SELECT * FROM ${device_links}),
reached(customer_id, hops, nearest_origin) USING KEY (customer_id) AS (
    SELECT DISTINCT customer_id, 0, customer_id FROM ${stream_alerts}
    WHERE alert_severity = 'CRITICAL' AND customer_id IS NOT NULL
    UNION ALL
    SELECT target, min(hops) + 1, min(nearest_origin)
    FROM reached
    JOIN links ON source = customer_id
    WHERE target NOT IN (SELECT customer_id FROM recurring.reached)
    GROUP BY target
)
SELECT * FROM reached
