-- Raw transactions with the value that each typed column reads as.
SELECT *,
    if(transaction_date ~ '^\d{4}-\d\d-\d\d$', try_cast(transaction_date AS DATE), NULL) AS date_value,
    if(batch_date ~ '^\d{4}-\d\d-\d\d$', try_cast(batch_date AS DATE), NULL) AS delivery_value,
    if(transaction_ts ~ '^\d{4}-\d\d-\d\d \d\d:\d\d:\d\d$', try_strptime(transaction_ts, '%Y-%m-%d %H:%M:%S'), NULL) AS ts_value,
    if(ingestion_ts ~ '^\d{4}-\d\d-\d\d \d\d:\d\d:\d\d$', try_strptime(ingestion_ts, '%Y-%m-%d %H:%M:%S'), NULL) AS export_value,
    if(trim(amount) ~ '^[+-]?\d+(\.\d+)?([eE][+-]?\d\d?)?$', try_cast(amount AS DOUBLE), NULL) AS amount_value,
    if(trim(amount_usd) ~ '^[+-]?\d+(\.\d+)?([eE][+-]?\d\d?)?$', try_cast(amount_usd AS DOUBLE), NULL) AS usd_value,
    if(trim(fee_charged) ~ '^[+-]?\d+(\.\d+)?([eE][+-]?\d\d?)?$', try_cast(fee_charged AS DOUBLE), NULL) AS fee_value,
    if(trim(net_amount_usd) ~ '^[+-]?\d+(\.\d+)?([eE][+-]?\d\d?)?$', try_cast(net_amount_usd AS DOUBLE), NULL) AS net_value,
    if(trim(risk_flag) ~ '^[+-]?\d+$', try_cast(risk_flag AS INT), NULL) AS flag_value,
    if(trim(is_international) ~ '^[+-]?\d+$', try_cast(is_international AS INT), NULL) AS international_value,
    if(upper(status) IN ('COMPLETED', 'FAILED', 'PENDING', 'REVERSED'), upper(status), 'UNKNOWN') AS status_clean,
    transaction_id IS NOT NULL AND customer_id IS NOT NULL AND amount_usd IS NOT NULL AS is_usable
FROM transactions_raw
