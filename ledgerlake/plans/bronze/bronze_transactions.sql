SELECT * EXCLUDE (file_name, file_date, corrupt_record, fields), file_name AS source_file, file_date AS bronze_batch_date,
    year(file_date)::INT AS year, month(file_date)::INT AS month, day(file_date)::INT AS day
FROM ${landed_records}
WHERE transaction_id IS NOT NULL AND customer_id IS NOT NULL AND amount_usd IS NOT NULL
