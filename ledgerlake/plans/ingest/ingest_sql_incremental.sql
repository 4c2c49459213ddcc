SELECT * FROM (
    SELECT * REPLACE ('ADF_INCREMENTAL' AS load_type),
        (SELECT coalesce(max(last_watermark), TIMESTAMP '1900-01-01') FROM ingest_watermarks w
            WHERE source_table = 'crm_customers' AND w.is_active = 1) AS previous_watermark
    FROM ${ingest_sql_full}
)
WHERE updated_at > previous_watermark AND updated_at <= ingestion_ts
