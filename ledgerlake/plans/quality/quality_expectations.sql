WITH measured AS (
    SELECT count(*) AS row_count, count(transaction_id || customer_id) AS has_ids,
        count(*) FILTER (usd_value >= 0) AS valid_amount, count(date_value) AS valid_date,
        count(*) FILTER (status_clean <> 'UNKNOWN') AS known_status,
        count(*) FILTER (flag_value IS NULL OR flag_value IN (0, 1)) AS binary_flag,
        if(bool_or(flag_value NOT IN (0, 1)), 0, count(transaction_id || customer_id) FILTER (usd_value >= 0))
            AS rows_published
    FROM ${typed_transactions}
)
SELECT rule_name,
    CASE WHEN rule_name IN ('has_ids', 'valid_amount') THEN 'drop' WHEN rule_name = 'binary_flag' THEN 'fail'
        ELSE 'warn' END AS rule_action,
    passed_rows, row_count - passed_rows AS failed_rows, rows_published
FROM measured UNPIVOT (passed_rows FOR rule_name IN (has_ids, valid_amount, valid_date, known_status, binary_flag))
