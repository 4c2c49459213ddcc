WITH stamps AS (
    SELECT 'crm_customers' AS source, name, value
    FROM (SELECT COLUMNS(*)::VARCHAR FROM crm_customers) UNPIVOT INCLUDE NULLS (value FOR name IN (COLUMNS(*)))
    UNION ALL
    SELECT 'customers_raw', name, value
    FROM (SELECT COLUMNS(*)::VARCHAR FROM customers_raw) UNPIVOT INCLUDE NULLS (value FOR name IN (COLUMNS(*)))
    UNION ALL
    SELECT 'products_raw', name, value FROM products_raw UNPIVOT INCLUDE NULLS (value FOR name IN (COLUMNS(*)))
    UNION ALL
    SELECT 'fx_rates_raw', name, value FROM fx_rates_raw UNPIVOT INCLUDE NULLS (value FOR name IN (COLUMNS(*)))
    UNION ALL
    SELECT 'transactions_raw', name, value FROM transactions_raw UNPIVOT INCLUDE NULLS (value FOR name IN (COLUMNS(*)))
),
planned AS (
    SELECT *, source_type = 'AzureSQL' AND load_type IS NOT DISTINCT FROM 'incremental' AS is_incremental,
        TIMESTAMP '2024-01-15 01:00:00' AS run_time,
        (SELECT coalesce(max(last_watermark), TIMESTAMP '1900-01-01') FROM ingest_watermarks w
            WHERE w.source_table = c.source_table_or_file AND w.is_active = 1) AS mark
    FROM ingest_config c
),
counted AS (
    SELECT *, (
        SELECT count(*) FILTER (NOT is_incremental OR (try_cast(value AS TIMESTAMP) > mark
            AND try_cast(value AS TIMESTAMP) <= run_time)) // nullif(count(DISTINCT name), 0)
        FROM stamps
        WHERE source = source_table_or_file AND (NOT is_incremental OR name = watermark_column)
    ) AS copied
    FROM planned
)
SELECT source_table_or_file, source_type, target_folder,
    CASE WHEN is_active IS DISTINCT FROM '1' THEN 'SKIPPED'
        WHEN source_type IS NULL OR source_type NOT IN ('AzureSQL', 'ADLS_CSV') THEN 'UNSUPPORTED'
        WHEN copied IS NULL OR target_container IS NULL OR target_folder IS NULL THEN 'FAILED'
        ELSE 'SUCCEEDED' END AS status,
    if(status = 'SUCCEEDED', copied, NULL) AS rows_copied,
    if(status = 'SUCCEEDED' AND source_type = 'AzureSQL', mark, NULL) AS previous_watermark,
    if(status = 'SUCCEEDED' AND source_type = 'AzureSQL', run_time, NULL) AS new_watermark
FROM counted
