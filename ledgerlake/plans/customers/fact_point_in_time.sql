SELECT transaction_id, f.customer_id, transaction_date, amount_usd, scd_version,
    coalesce(segment, 'Unknown') AS segment_then, coalesce(risk_rating, 'Unknown') AS risk_rating_then,
    customer_risk_rating AS risk_rating_now
FROM ${gold_fact_transactions} f
LEFT JOIN ${silver_customers_scd2} c
    ON c.customer_id = f.customer_id AND scd_start_date <= transaction_date AND transaction_date < scd_end_date
