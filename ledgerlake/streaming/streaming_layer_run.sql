WITH txn_events AS (SELECT * FROM ${stream_json_ingest})
SELECT 'silver_transactions_stream' AS table_name, count(*) AS row_count,
    sum(amount_usd::DECIMAL(24, 4))::DOUBLE AS volume_usd
FROM ${stream_silver_events}
UNION ALL
SELECT 'gold_realtime_alerts', count(*), sum(amount_usd::DECIMAL(24, 4)) FROM ${stream_alerts}
UNION ALL
SELECT 'gold_streaming_kpi', count(*), sum(total_volume_usd::DECIMAL(24, 4)) FROM ${gold_streaming_kpi}
UNION ALL
SELECT 'silver_transactions_unified', count(*), sum(amount_usd::DECIMAL(24, 4)) FROM ${unified_transactions_view}
