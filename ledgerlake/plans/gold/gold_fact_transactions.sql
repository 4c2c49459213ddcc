WITH silver AS (FROM ${silver_transactions}), customers AS (FROM ${silver_customers_scd2})
SELECT *, '2024-01-15' AS gold_batch_date FROM ${fact_of_silver}
