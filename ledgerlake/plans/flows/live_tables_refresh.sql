SELECT nullif(transaction_date, '') AS transaction_date, count(*) AS total_txns,
    sum(usd_value::DECIMAL(24, 4))::DOUBLE AS total_volume, count(*) FILTER (flag_value = 1) AS suspicious_count
FROM ${typed_transactions}
GROUP BY 1
