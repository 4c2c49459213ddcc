WITH versions AS (SELECT * FROM ${silver_customers_scd2})
SELECT v.customer_id, v.scd_version, v.scd_start_date, v.scd_end_date, v.risk_rating,
    if(v.is_current = 0, v.scd_end_date - v.scd_start_date, NULL)::INT AS days_valid, p.risk_rating AS previous_risk_rating,
    if(v.scd_version = 1, NULL, concat_ws(',',
        if(v.segment IS DISTINCT FROM p.segment, 'segment', NULL),
        if(v.risk_rating IS DISTINCT FROM p.risk_rating, 'risk_rating', NULL),
        if(v.kyc_status IS DISTINCT FROM p.kyc_status, 'kyc_status', NULL),
        if(v.credit_score IS DISTINCT FROM p.credit_score, 'credit_score', NULL),
        if(v.annual_income_usd IS DISTINCT FROM p.annual_income_usd, 'annual_income_usd', NULL),
        if(v.is_active IS DISTINCT FROM p.is_active, 'is_active', NULL)
    )) AS changed_fields
FROM versions v
LEFT JOIN versions p ON p.customer_id = v.customer_id AND p.scd_version = v.scd_version - 1
