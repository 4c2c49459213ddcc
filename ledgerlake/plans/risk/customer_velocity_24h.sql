SELECT transaction_id, customer_id, transaction_ts, count(*) OVER last_day AS txn_count_24h,
    coalesce(sum(amount_usd::DECIMAL(24, 4)) OVER last_day, 0)::DOUBLE AS volume_usd_24h,
    (sum(is_suspicious) OVER last_day)::BIGINT AS suspicious_count_24h
FROM ${silver_transactions}
WHERE transaction_ts IS NOT NULL
WINDOW last_day AS (
    PARTITION BY customer_id ORDER BY transaction_ts RANGE BETWEEN INTERVAL 86399 SECONDS PRECEDING AND CURRENT ROW
)
