SELECT file_name AS source_file, file_date AS bronze_batch_date, 'Invalid data' AS quarantine_reason,
    if(corrupt_record IS NOT NULL, 'corrupt_record', concat_ws(',', if(transaction_id IS NULL, 'transaction_id', NULL),
        if(customer_id IS NULL, 'customer_id', NULL), if(amount_usd IS NULL, 'amount_usd', NULL))) AS failed_rules,
    * EXCLUDE (file_name, file_date, fields)
FROM ${landed_records}
WHERE transaction_id IS NULL OR customer_id IS NULL OR amount_usd IS NULL
