WITH fact AS (SELECT * FROM ${gold_fact_transactions})
SELECT *, '2024-01-15' AS gold_batch_date FROM ${daily_kpi_of_fact}
