WITH refined AS MATERIALIZED (FROM ${silver_transactions}), customers AS MATERIALIZED (FROM ${silver_customers_scd2}),
built AS MATERIALIZED (WITH silver AS (FROM refined) FROM ${fact_of_silver}),
strict AS MATERIALIZED (WITH fact AS (FROM built WHERE amount_usd >= 0 AND transaction_date IS NOT NULL) FROM ${gold_sizes_of_fact}),
lenient AS (WITH fact AS (FROM built WHERE transaction_date IS NOT NULL) FROM ${gold_sizes_of_fact}),
violations AS (
    SELECT refresh_no, count(transaction_id) FILTER (transaction_date IS NULL) AS undated,
        count(*) FILTER (customer_segment = 'Unknown') AS strangers, count(*) FILTER (amount_usd < 0) AS negative
    FROM (VALUES (1), (2)) refreshes(refresh_no) LEFT JOIN built ON refresh_no = 2 OR amount_usd >= 0
    GROUP BY refresh_no
),
stored AS (
    FROM violations, strict WHERE refresh_no = 1 OR negative > 0
    UNION ALL FROM violations, lenient WHERE refresh_no = 2 AND negative = 0
)
SELECT refresh_no, table_name, CASE WHEN negative = 0 THEN 'PUBLISHED' WHEN is_fact THEN 'FAILED' ELSE 'SKIPPED' END AS status,
    if(is_fact, undated, unruled) AS drop_rows, if(is_fact, strangers, unruled) AS warn_rows,
    if(is_fact, negative, unruled) AS fail_rows, row_count, volume_usd
FROM (SELECT *, table_name = 'gold_fact_transactions' AS is_fact, if(negative = 0, 0, NULL) AS unruled FROM stored)
UNION ALL
SELECT 1, 'silver_transactions', 'PUBLISHED', count(*) - count(*) FILTER (amount_usd >= 0), count(*) FILTER (status_clean = 'UNKNOWN'),
    0, count(*) FILTER (amount_usd >= 0), sum(amount_usd::DECIMAL(24, 4)) FILTER (amount_usd >= 0)
FROM refined
UNION ALL
SELECT 2, 'silver_transactions', 'PUBLISHED', 0, count(*) - count(*) FILTER (amount_usd >= 0 AND status_clean <> 'UNKNOWN'),
    0, count(*), sum(amount_usd::DECIMAL(24, 4))
FROM refined
