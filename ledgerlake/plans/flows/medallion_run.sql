WITH transactions_raw AS (SELECT * FROM ${bronze_transactions})
SELECT * FROM ${gold_daily_kpi}
