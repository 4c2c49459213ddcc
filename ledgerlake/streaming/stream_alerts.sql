SELECT event_id, customer_id, product_id, amount_usd, currency, channel, ip_country, risk_flag, anomaly_score,
    alert_severity, status_clean, event_ts
FROM ${stream_silver_events}
WHERE is_suspicious = 1
