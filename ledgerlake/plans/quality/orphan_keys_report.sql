WITH silver AS (SELECT * FROM ${silver_transactions}),
orphans AS (
    SELECT 'customer_id' AS key_name, customer_id AS key_value, amount_usd, transaction_date
    FROM silver ANTI JOIN ${silver_customers_scd2} USING (customer_id)
    UNION ALL
    SELECT 'product_id', product_id, amount_usd, transaction_date FROM silver ANTI JOIN products_raw USING (product_id)
)
SELECT key_name, key_value, count(*) AS txn_count, sum(amount_usd::DECIMAL(24, 4))::DOUBLE AS volume_usd,
    min(transaction_date) AS first_date, max(transaction_date) AS last_date
FROM orphans
GROUP BY ALL
