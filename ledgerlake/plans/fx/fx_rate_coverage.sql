SELECT a.currency, count(*) AS txn_count, count(*) FILTER (rate_date = a.transaction_date) AS same_day_count,
    count(*) FILTER (rate_date < a.transaction_date) AS carried_count,
    count(*) FILTER (rate_date IS NULL) AS unquoted_count, max(a.transaction_date - rate_date)::INT AS max_rate_age_days,
    coalesce(sum(amount_usd::DECIMAL(24, 4)) FILTER (rate_date IS NULL), 0)::DOUBLE AS unquoted_booked_usd
FROM ${fx_asof_enrichment} a
JOIN ${silver_transactions} USING (transaction_id)
WHERE a.currency IS DISTINCT FROM 'USD'
GROUP BY ALL
