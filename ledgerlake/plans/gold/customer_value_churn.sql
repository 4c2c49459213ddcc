SELECT *, (DATE '2024-01-15' - last_txn_date)::INT AS days_inactive,
    CASE WHEN lifetime_value_usd > 500000 THEN 'HIGH' WHEN lifetime_value_usd > 100000 THEN 'MEDIUM' ELSE 'LOW' END
        AS value_tier,
    CASE WHEN days_inactive <= 30 THEN 'LOW' WHEN days_inactive <= 90 THEN 'MEDIUM' ELSE 'HIGH' END AS churn_risk
FROM (
    SELECT customer_id, count(*) AS total_txns, coalesce(sum(amount_usd::DECIMAL(24, 4)), 0)::DOUBLE AS lifetime_value_usd,
        max(transaction_date) AS last_txn_date
    FROM ${gold_fact_transactions}
    GROUP BY ALL
)
