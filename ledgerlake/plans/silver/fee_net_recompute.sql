WITH priced AS (
    SELECT s.*, if(trim(p.fee_percentage) ~ '^[+-]?\d+(\.\d+)?$', try_cast(p.fee_percentage AS DOUBLE), NULL) AS percent,
        round(amount::DECIMAL(20, 4) * percent::DECIMAL(12, 6) * 0.01, 2) AS fee,
        sign(fee) * (((abs(fee) * 100)::HUGEINT * 200000000 // (fx_rate * 1e8)::HUGEINT + 1) // 2)::BIGINT * 0.01 AS fee_usd
    FROM ${silver_transactions} s
    LEFT JOIN products_raw p USING (product_id)
)
SELECT transaction_id, percent AS fee_percentage, fee::DOUBLE AS list_fee, fee_usd::DOUBLE AS list_fee_usd,
    (amount_usd_fx_adjusted::DECIMAL(20, 2) - fee_usd)::DOUBLE AS list_net_usd,
    (amount_usd_fx_adjusted::DECIMAL(20, 2) - fee)::DOUBLE AS list_net_unconverted,
    round(fee_charged::DECIMAL(20, 4) - fee::DECIMAL(20, 2), 2)::DOUBLE AS fee_difference
FROM priced
