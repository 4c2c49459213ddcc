SELECT transaction_id AS event_id, customer_id, product_id, amount_usd, currency, channel, status_clean, is_completed,
    is_failed, is_suspicious, anomaly_score, silver_batch_date AS batch_date, 'batch' AS source_type
FROM ${silver_transactions}
UNION ALL
SELECT event_id, customer_id, product_id, amount_usd, currency, channel, status_clean, is_completed,
    is_failed, is_suspicious, anomaly_score, stream_batch_date, 'streaming'
FROM ${stream_silver_events}
