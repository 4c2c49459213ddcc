SELECT transaction_id, risk_flag,
    if(amount > 500000 OR (c.risk_rating = 'High'
        AND amount::DECIMAL(24, 4) > 0.85 * try_cast(p.max_transaction_amount AS DECIMAL(24, 4))), 1, 0) AS rule_flag,
    if(currency <> 'USD', 1, 0) AS rule_international, (coalesce(risk_flag, 0) <> rule_flag)::INT AS flag_differs
FROM ${silver_transactions} s
LEFT JOIN ${silver_customers_scd2} c ON c.customer_id = s.customer_id AND c.is_current = 1
LEFT JOIN products_raw p ON p.product_id = s.product_id
