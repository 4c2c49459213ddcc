WITH earlier_rates AS (FROM fx_rates_raw), later_rates AS (FROM fx_rates_raw),
earlier_exports AS (FROM customers_raw WHERE snapshot_date < DATE '2024-01-15'),
versions AS MATERIALIZED (SELECT *, amount_usd::DECIMAL(24, 4) AS usd FROM ${batch_and_merged_day}),
landed AS MATERIALIZED (SELECT count(*) AS later, count(*) FILTER (bronze_batch_date < DATE '2024-01-15') AS earlier FROM ${bronze_transactions}),
earlier_customers AS MATERIALIZED (WITH customers_raw AS (FROM earlier_exports) FROM ${silver_customers_scd2}),
after_batch AS MATERIALIZED (
    WITH silver AS (FROM versions WHERE NOT is_delivered), customers AS (FROM earlier_customers), fact AS (FROM ${fact_of_silver})
    FROM ${gold_sizes_of_fact}
    UNION ALL SELECT 'bronze_transactions', earlier, NULL FROM landed
    UNION ALL SELECT 'silver_transactions', count(*), sum(usd) FROM silver
    UNION ALL SELECT 'silver_customers', count(*), NULL FROM customers
),
after_merge AS (
    WITH silver AS (FROM versions WHERE wins), customers AS (FROM ${silver_customers_scd2}), fact AS (FROM ${fact_of_silver})
    SELECT *, row_count AS rows_logged FROM ${gold_sizes_of_fact}
    UNION ALL SELECT 'bronze_transactions', later, NULL, later - earlier FROM landed
    UNION ALL SELECT 'silver_transactions', count(*), sum(usd), count(*) FILTER (is_delivered) FROM silver
    UNION ALL SELECT 'silver_customers', count(*), NULL, count(*) - (SELECT count(*) FROM earlier_customers) FROM customers
),
txn_events AS MATERIALIZED (FROM ${stream_json_ingest}),
streamed AS MATERIALIZED (
    SELECT 'silver_transactions_stream', count(*) AS row_count, sum(amount_usd::DECIMAL(24, 4)) FROM txn_events
    UNION ALL SELECT 'gold_realtime_alerts', count(*), sum(amount_usd::DECIMAL(24, 4)) FROM ${stream_alerts}
    UNION ALL SELECT 'gold_streaming_kpi', count(*), sum(total_volume_usd::DECIMAL(24, 4)) FROM ${gold_streaming_kpi}
),
unified AS (SELECT usd, is_delivered, wins FROM versions UNION ALL SELECT amount_usd::DECIMAL(24, 4), false, true FROM txn_events)
SELECT 1 AS stage_no, *, row_count AS rows_logged FROM after_batch
UNION ALL SELECT 2, *, NULL FROM after_batch
UNION ALL SELECT 2, *, row_count FROM streamed
UNION ALL SELECT 2, 'silver_transactions_unified', count(*), sum(usd), NULL FROM unified WHERE NOT is_delivered
UNION ALL SELECT 3, * FROM after_merge
UNION ALL SELECT 3, *, NULL FROM streamed
UNION ALL SELECT 3, 'silver_transactions_unified', count(*), sum(usd), NULL FROM unified WHERE wins
