WITH transactions_raw AS (SELECT * FROM ${bronze_transactions} WHERE bronze_batch_date = DATE '2024-01-15')
SELECT * FROM ${silver_transactions}
