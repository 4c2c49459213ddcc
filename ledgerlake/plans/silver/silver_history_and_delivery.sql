-- Silver rows of the deliveries before December 2023 and of the rest, each refined on its own.
WITH ledger AS (SELECT * EXCLUDE (is_usable, status_clean) FROM ${typed_transactions}),
history AS (
    WITH transactions_raw AS (SELECT COLUMNS(lambda c: c NOT LIKE '%_value') FROM ledger WHERE delivery_value < DATE '2023-12-01')
    SELECT * FROM ${silver_transactions}
),
delivery AS (
    WITH transactions_raw AS (
        SELECT COLUMNS(lambda c: c NOT LIKE '%_value') FROM ledger
        WHERE delivery_value >= DATE '2023-12-01' OR delivery_value IS NULL
    )
    SELECT * FROM ${silver_transactions}
)
SELECT *,
    count(*) OVER (PARTITION BY transaction_id) = 2 AS is_contested,
    row_number() OVER (
        PARTITION BY transaction_id ORDER BY try_strptime(ingestion_ts, '%Y-%m-%d %H:%M:%S') DESC, is_delivered
    ) = 1 AS wins
FROM (SELECT *, false AS is_delivered FROM history UNION ALL SELECT *, true FROM delivery)
