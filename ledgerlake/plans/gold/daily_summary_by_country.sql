SELECT transaction_date, customer_segment, product_category, customer_country, count(*) AS total_transactions,
    sum(is_completed)::BIGINT AS completed_count, sum(is_failed)::BIGINT AS failed_count,
    sum(amount_usd::DECIMAL(24, 4))::DOUBLE AS total_volume_usd, avg(amount_usd::DECIMAL(24, 4)) AS avg_txn_value,
    count(DISTINCT customer_id) AS unique_customers, round(10000 * sum(is_completed) / count(*)) / 100 AS success_rate,
    max(amount_usd) AS max_txn_value, sum(net_amount_usd::DECIMAL(24, 4))::DOUBLE AS net_volume_usd,
    count(*) FILTER (is_international = 1) AS international_count,
    count(*) FILTER (risk_flag = 1 OR amount_usd > 100000) AS suspicious_count
FROM ${gold_fact_transactions}
GROUP BY ALL
