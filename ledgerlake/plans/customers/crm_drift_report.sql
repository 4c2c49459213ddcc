SELECT customer_id, if(d.scd_version IS NULL, 'missing', 'outdated') AS drift,
    if(d.scd_version IS NULL, NULL, concat_ws(',',
        if(trim(c.segment, ' ') IS DISTINCT FROM d.segment, 'segment', NULL),
        if(trim(c.risk_rating, ' ') IS DISTINCT FROM d.risk_rating, 'risk_rating', NULL),
        if(trim(c.kyc_status, ' ') IS DISTINCT FROM d.kyc_status, 'kyc_status', NULL),
        if(c.credit_score IS DISTINCT FROM d.credit_score, 'credit_score', NULL),
        if(c.annual_income_usd::DOUBLE IS DISTINCT FROM d.annual_income_usd, 'annual_income_usd', NULL),
        if(c.is_active::INT IS DISTINCT FROM d.is_active, 'is_active', NULL)
    )) AS changed_fields,
    c.updated_at,
    c.updated_at IS NULL OR c.updated_at <= (
        SELECT coalesce(max(last_watermark), TIMESTAMP '1900-01-01') FROM ingest_watermarks w
        WHERE source_table = 'crm_customers' AND w.is_active = 1
    ) AS needs_full_load
FROM crm_customers c
LEFT JOIN (SELECT * FROM ${silver_customers_scd2} WHERE is_current = 1) d USING (customer_id)
WHERE changed_fields IS DISTINCT FROM ''
