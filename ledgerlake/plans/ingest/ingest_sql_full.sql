SELECT * REPLACE (
        nullif(customer_id, '') AS customer_id, nullif(full_name, '') AS full_name, nullif(email, '') AS email,
        nullif(phone, '') AS phone, nullif(country, '') AS country, nullif(country_code, '') AS country_code,
        nullif(city, '') AS city, nullif(segment, '') AS segment, nullif(risk_rating, '') AS risk_rating,
        nullif(kyc_status, '') AS kyc_status, nullif(source_system, '') AS source_system
    ),
    '2024-01-15' AS batch_date, TIMESTAMP '2024-01-15 01:00:00' AS ingestion_ts, 'ADF_FULL' AS load_type
FROM crm_customers
