SELECT transaction_id, transaction_date, s.currency, amount, rate_date, coalesce(r.fx_rate, 1) AS fx_rate,
    sign(amount) * (((abs(amount) * 1e4)::HUGEINT * 2000000 // (coalesce(r.fx_rate, 1) * 1e8)::HUGEINT + 1) // 2)
        / 100 AS amount_usd_asof
FROM ${silver_transactions} s
ASOF LEFT JOIN ${fx_rates_clean} r ON s.currency = r.currency AND s.transaction_date >= r.rate_date
