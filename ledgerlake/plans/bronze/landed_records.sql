-- Each line of the landed transaction files, split into its fields.
WITH split AS (
    SELECT file_name, file_date, line, list_transform(
        regexp_extract_all(',' || line, ',("(?:\\"|[^"])*"?[^,]*|[^,]*)', 1),
        lambda field: nullif(if(field LIKE '"%', replace(regexp_replace(field, '^"|"$', '', 'g'), '\"', '"'), field), '')
    ) AS fields
    FROM txn_csv_lines
    WHERE line_no > 1 AND trim(line, ' ') <> ''
),
checked AS (SELECT * EXCLUDE (fields), if(len(fields) = 21, fields, NULL) AS f FROM split)
SELECT file_name, file_date, if(f IS NULL, line, NULL) AS corrupt_record, f AS fields,
    f[1] AS transaction_id, f[2] AS customer_id, f[3] AS product_id, f[4] AS product_category, f[5] AS transaction_date,
    f[6] AS transaction_time, f[7] AS transaction_ts, f[8] AS amount, f[9] AS currency, f[10] AS amount_usd,
    f[11] AS fee_charged, f[12] AS net_amount_usd, f[13] AS channel, f[14] AS status, f[15] AS country,
    f[16] AS risk_flag, f[17] AS is_international, f[18] AS reference_number, f[19] AS batch_date,
    f[20] AS source_system, f[21] AS ingestion_ts
FROM checked
