WITH cells AS (
    SELECT 'customers' AS entity, column_name, value
    FROM customers_raw UNPIVOT INCLUDE NULLS (value FOR column_name IN (COLUMNS(* EXCLUDE (snapshot_date))))
    UNION ALL
    SELECT 'products', column_name, value FROM products_raw UNPIVOT INCLUDE NULLS (value FOR column_name IN (COLUMNS(*)))
    UNION ALL
    SELECT 'fx_rates', column_name, value FROM fx_rates_raw UNPIVOT INCLUDE NULLS (value FOR column_name IN (COLUMNS(*)))
),
declared AS (
    SELECT regexp_replace(table_name, '_raw$', '') AS entity, column_name
    FROM information_schema.columns
    WHERE table_name IN ('customers_raw', 'products_raw', 'fx_rates_raw') AND column_name <> 'snapshot_date'
)
SELECT entity, column_name, count(cells.entity) AS row_count, row_count - count(nullif(value, '')) AS null_count,
    count(DISTINCT nullif(value, '')) AS distinct_count, coalesce(sum(length(value)), 0)::BIGINT AS total_chars
FROM declared
LEFT JOIN cells USING (entity, column_name)
GROUP BY entity, column_name
