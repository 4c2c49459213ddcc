SELECT transaction_id, customer_id, product_id, product_category, date_value AS transaction_date, transaction_time,
    ts_value AS transaction_ts, amount_value AS amount, upper(trim(t.currency)) AS currency, usd_value AS amount_usd,
    fee_value AS fee_charged, net_value AS net_amount_usd, channel, status, country, flag_value AS risk_flag,
    international_value AS is_international, reference_number, batch_date, source_system, ingestion_ts, status_clean,
    coalesce(r.fx_rate, 1) AS fx_rate,
    sign(amount_value)
        * (((abs(amount_value) * 1e4)::HUGEINT * 2000000 // (coalesce(r.fx_rate, 1) * 1e8)::HUGEINT + 1) // 2)
        / 100 AS amount_usd_fx_adjusted,
    year(date_value)::INT AS txn_year, month(date_value)::INT AS txn_month, day(date_value)::INT AS txn_day,
    hour(ts_value)::INT AS txn_hour,
    CASE WHEN usd_value < 1000 THEN 'micro' WHEN usd_value < 10000 THEN 'small' WHEN usd_value < 100000 THEN 'medium'
        ELSE 'large' END AS amount_band,
    (0.5 * flag_value + if(usd_value < 100000, 0, 0.4))::DOUBLE AS anomaly_score,
    (status_clean = 'COMPLETED')::INT AS is_completed, (status_clean = 'FAILED')::INT AS is_failed,
    if(flag_value = 1 OR usd_value > 100000, 1, 0) AS is_suspicious, '2024-01-15' AS silver_batch_date
FROM ${ranked_transactions} t
LEFT JOIN ${fx_rates_clean} r ON r.currency = upper(trim(t.currency)) AND r.is_latest = 1
WHERE is_usable AND place = 1
