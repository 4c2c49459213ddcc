WITH cells AS (
    SELECT unnest(range(1, 9)) AS place,
        unnest([transaction_date, transaction_ts, amount, amount_usd, fee_charged, net_amount_usd, risk_flag,
            is_international]) AS text,
        unnest([date_value IS NULL, ts_value IS NULL, amount_value IS NULL, usd_value IS NULL, fee_value IS NULL,
            net_value IS NULL, flag_value IS NULL, international_value IS NULL]) AS unreadable
    FROM ${typed_transactions}
),
names AS (
    SELECT unnest(range(1, 9)) AS place,
        unnest(['transaction_date', 'transaction_ts', 'amount', 'amount_usd', 'fee_charged', 'net_amount_usd',
            'risk_flag', 'is_international']) AS column_name
),
texts AS (SELECT *, count(*) OVER (PARTITION BY place, text) AS copies FROM cells)
SELECT column_name, count(copies) FILTER (text IS NULL) AS null_count, count(*) FILTER (NOT unreadable) AS readable_count,
    count(text) FILTER (unreadable) AS failed_count,
    first(text ORDER BY copies DESC, text) FILTER (unreadable AND text IS NOT NULL) AS commonest_failure
FROM names
LEFT JOIN texts USING (place)
GROUP BY ALL
