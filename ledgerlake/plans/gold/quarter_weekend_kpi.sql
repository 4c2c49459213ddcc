SELECT txn_year, quarter(transaction_date)::INT AS txn_quarter, (isodow(transaction_date) > 5)::INT AS is_weekend, channel,
    count(*) AS txn_count, count(DISTINCT transaction_date) AS active_days,
    sum(amount_usd::DECIMAL(24, 4))::DOUBLE AS volume_usd, round(10000 * sum(is_completed) / count(*)) / 100 AS success_rate
FROM ${gold_fact_transactions}
WHERE transaction_date IS NOT NULL
GROUP BY ALL
