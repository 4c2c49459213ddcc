-- Silver rows of the landed files before 2024-01-15 and of the rest. The enclosing statement supplies each side's rates.
WITH accepted AS MATERIALIZED (FROM ${bronze_transactions}),
history AS (
    WITH transactions_raw AS (FROM accepted WHERE bronze_batch_date < DATE '2024-01-15'), fx_rates_raw AS (FROM earlier_rates)
    SELECT *, false AS is_delivered FROM ${silver_transactions}
),
delivery AS (
    WITH transactions_raw AS (FROM accepted WHERE bronze_batch_date >= DATE '2024-01-15'), fx_rates_raw AS (FROM later_rates)
    SELECT *, true AS is_delivered FROM ${silver_transactions}
)
SELECT *, row_number() OVER (
    PARTITION BY transaction_id ORDER BY try_strptime(ingestion_ts, '%Y-%m-%d %H:%M:%S') DESC, is_delivered
) = 1 AS wins
FROM (FROM history UNION ALL FROM delivery)
