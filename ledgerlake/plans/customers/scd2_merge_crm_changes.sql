WITH candidates AS (
    SELECT customer_id, email, phone, country, segment, risk_rating, kyc_status, credit_score, annual_income_usd,
        is_active, scd_start_date
    FROM ${silver_customers_scd2}
    UNION ALL
    SELECT customer_id,
        left(string_split(email, '@')[1], 1) || '***@' || left(string_split(email, '@')[2], 1) || '***.com',
        '****' || right(phone, 4), trim(country, ' '), trim(segment, ' '), trim(risk_rating, ' '), trim(kyc_status, ' '),
        credit_score, annual_income_usd::DOUBLE, is_active::INT, (SELECT max(snapshot_date) + 1 FROM customers_raw)
    FROM ${ingest_sql_incremental}
),
opening AS (
    SELECT *, row(segment, risk_rating, kyc_status, credit_score, annual_income_usd, is_active) AS state
    FROM candidates
    QUALIFY state IS DISTINCT FROM lag(state) OVER (PARTITION BY customer_id ORDER BY scd_start_date)
)
SELECT customer_id, (row_number() OVER timeline)::INT AS scd_version, * EXCLUDE (customer_id, state),
    lead(scd_start_date, 1, DATE '9999-12-31') OVER timeline AS scd_end_date,
    (lead(scd_start_date) OVER timeline IS NULL)::INT AS is_current
FROM opening
WINDOW timeline AS (PARTITION BY customer_id ORDER BY scd_start_date)
