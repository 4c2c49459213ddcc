SELECT customer_id, scd_version, segment, risk_rating, kyc_status, country, credit_score, annual_income_usd, is_active,
    scd_start_date, scd_end_date
FROM ${silver_customers_scd2}
WHERE scd_start_date <= DATE '2023-03-31' AND scd_end_date > DATE '2023-03-31'
