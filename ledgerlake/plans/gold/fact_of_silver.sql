-- The fact rows of whatever the enclosing statement calls silver and customers.
SELECT transaction_id, s.customer_id, s.product_id, amount_usd, amount_usd_fx_adjusted, fee_charged, net_amount_usd,
    transaction_date, transaction_ts, txn_year, txn_month, txn_hour, currency, channel, status_clean, is_completed,
    is_failed, is_international, amount_band, risk_flag, anomaly_score,
    coalesce(c.segment, 'Unknown') AS customer_segment, coalesce(c.risk_rating, 'Unknown') AS customer_risk_rating,
    coalesce(c.country, s.country) AS customer_country, coalesce(p.category, s.product_category) AS product_category
FROM silver s
LEFT JOIN customers c ON c.customer_id = s.customer_id AND c.is_current = 1
LEFT JOIN products_raw p ON p.product_id = s.product_id
WHERE status_clean <> 'UNKNOWN'
