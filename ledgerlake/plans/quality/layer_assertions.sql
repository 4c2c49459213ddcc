WITH measured AS (
    SELECT 'silver_transactions' AS table_name, count(*) AS rows_checked, (count(*) = 0)::BIGINT AS not_empty,
        count(*) - count(transaction_id) AS no_null_ids, count(*) FILTER (amount_usd < 0) AS no_negative_amounts
    FROM ${silver_transactions}
    UNION ALL
    SELECT 'gold_fact_transactions', count(*), (count(*) = 0)::BIGINT, count(*) - count(transaction_id),
        count(*) FILTER (amount_usd < 0)
    FROM ${gold_fact_transactions}
)
SELECT table_name, check_name, rows_checked, violations, violations = 0 AS passed
FROM measured UNPIVOT (violations FOR check_name IN (not_empty, no_null_ids, no_negative_amounts))
