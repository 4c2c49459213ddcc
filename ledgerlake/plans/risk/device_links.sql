-- Every pair of customers who used the same device.
WITH uses AS (SELECT DISTINCT customer_id, device_id FROM txn_events)
SELECT DISTINCT a.customer_id AS source, b.customer_id AS target
FROM uses a
JOIN uses b ON a.device_id = b.device_id AND a.customer_id <> b.customer_id
