SELECT txn_year, txn_month, customer_segment,
    (row_number() OVER (PARTITION BY txn_year, txn_month, customer_segment ORDER BY volume DESC, customer_id))::INT
        AS volume_rank,
    customer_id, volume::DOUBLE AS volume_usd, txn_count
FROM (
    SELECT txn_year, txn_month, customer_segment, customer_id, sum(amount_usd::DECIMAL(24, 4)) AS volume,
        count(*) AS txn_count
    FROM ${gold_fact_transactions}
    WHERE is_completed = 1 AND transaction_date IS NOT NULL AND amount_usd IS NOT NULL
    GROUP BY ALL
)
QUALIFY volume_rank <= 10
