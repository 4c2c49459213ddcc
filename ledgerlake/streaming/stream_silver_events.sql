SELECT * REPLACE (upper(trim(currency, ' ')) AS currency),
    if(upper(status) IN ('COMPLETED', 'FAILED', 'PENDING'), upper(status), 'UNKNOWN') AS status_clean,
    (0.5 * coalesce(risk_flag, 0) + if(amount_usd > 50000, 0.4, 0) + if(is_international = 1, 0.1, 0))::DOUBLE
        AS anomaly_score,
    (anomaly_score >= 0.5)::INT AS is_suspicious,
    CASE WHEN amount_usd > 70000 THEN 'CRITICAL' WHEN amount_usd > 50000 THEN 'HIGH' WHEN is_suspicious = 1 THEN 'MEDIUM'
        ELSE 'LOW' END AS alert_severity,
    (status_clean = 'COMPLETED')::INT AS is_completed, (status_clean = 'FAILED')::INT AS is_failed,
    '2024-01-15' AS stream_batch_date, 'streaming' AS source_layer
FROM txn_events
