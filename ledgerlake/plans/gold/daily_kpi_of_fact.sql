-- The daily KPIs of whatever the enclosing statement calls fact.
SELECT transaction_date, txn_year, txn_month, customer_segment, product_category, count(*) AS total_transactions,
    sum(is_completed)::BIGINT AS completed_count, sum(is_failed)::BIGINT AS failed_count,
    sum(amount_usd::DECIMAL(24, 4))::DOUBLE AS total_volume_usd, avg(amount_usd::DECIMAL(24, 4)) AS avg_txn_value,
    count(DISTINCT customer_id) AS unique_customers, round(10000 * sum(is_completed) / count(*)) / 100 AS success_rate
FROM fact
GROUP BY ALL
