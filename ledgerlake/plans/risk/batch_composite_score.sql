SELECT transaction_id, customer_id, amount_usd, is_suspicious,
    (0.5 * coalesce(risk_flag, 0) + if(amount_usd > 50000, 0.4, 0) + if(is_international = 1, 0.1, 0))::DOUBLE
        AS composite_score,
    (composite_score >= 0.5)::INT AS would_alert,
    CASE WHEN amount_usd > 70000 THEN 'CRITICAL' WHEN amount_usd > 50000 THEN 'HIGH' WHEN would_alert = 1 THEN 'MEDIUM'
        ELSE 'LOW' END AS alert_severity
FROM ${silver_transactions}
