SELECT customer_id, full_name,
    left(string_split(email, '@')[1], 1) || '***@' || left(string_split(email, '@')[2], 1) || '***.com' AS email,
    '****' || right(phone, 4) AS phone, trim(country, ' ') AS country, country_code, city, trim(segment, ' ') AS segment,
    trim(risk_rating, ' ') AS risk_rating, trim(kyc_status, ' ') AS kyc_status, kyc_verified_date, kyc_expiry_date,
    onboarding_date, if(trim(credit_score) ~ '^[+-]?\d+$', try_cast(credit_score AS INT), NULL) AS credit_score,
    if(trim(annual_income_usd) ~ '^[+-]?\d+(\.\d+)?([eE][+-]?\d\d?)?$', try_cast(annual_income_usd AS DOUBLE), NULL)
        AS annual_income_usd,
    if(trim(is_active) ~ '^[+-]?\d+$', try_cast(is_active AS INT), NULL) AS is_active, created_at, updated_at,
    source_system, sha256(concat_ws('|', date_of_birth, customer_id)) AS dob_token, snapshot_date
FROM customers_raw
