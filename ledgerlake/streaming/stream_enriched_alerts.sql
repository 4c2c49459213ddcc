SELECT event_id, a.customer_id, event_ts, amount_usd, alert_severity, coalesce(segment, 'Unknown') AS customer_segment,
    coalesce(risk_rating, 'Unknown') AS customer_risk_rating, country AS customer_country, email AS masked_email,
    category AS product_category
FROM ${stream_alerts} a
LEFT JOIN ${silver_customers_scd2} c ON c.customer_id = a.customer_id AND c.is_current = 1
LEFT JOIN products_raw p ON p.product_id = a.product_id
