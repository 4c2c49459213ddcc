WITH versions AS (SELECT * FROM ${silver_customers_scd2})
SELECT s.customer_id, v.kyc_status, count(*) AS txn_count, sum(amount_usd::DECIMAL(24, 4))::DOUBLE AS volume_usd,
    min(transaction_date) AS first_date, max(transaction_date) AS last_date, c.kyc_status AS current_kyc_status
FROM ${silver_transactions} s
JOIN versions v
    ON v.customer_id = s.customer_id AND v.scd_start_date <= transaction_date AND transaction_date < v.scd_end_date
JOIN versions c ON c.customer_id = s.customer_id AND c.is_current = 1
WHERE is_completed = 1 AND v.kyc_status IS DISTINCT FROM 'Verified'
GROUP BY ALL
