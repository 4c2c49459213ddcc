WITH months AS (
    SELECT s.currency, txn_year, txn_month, count(*) AS txn_count, sum(amount_usd::DECIMAL(24, 4)) AS booked,
        sum(amount_usd_asof::DECIMAL(24, 4)) AS daily, sum(amount_usd_fx_adjusted::DECIMAL(24, 4)) AS latest
    FROM ${silver_transactions} s
    JOIN ${fx_asof_enrichment} a USING (transaction_id)
    WHERE s.amount IS NOT NULL AND amount_usd IS NOT NULL AND rate_date IS NOT NULL
    GROUP BY ALL
)
SELECT currency, txn_year, txn_month, txn_count, booked::DOUBLE AS booked_usd, daily::DOUBLE AS asof_usd,
    latest::DOUBLE AS latest_usd, round(booked - daily, 2)::DOUBLE AS booking_gap_usd,
    round(latest - daily, 2)::DOUBLE AS revaluation_usd
FROM months
