SELECT customer_id, count(*) FILTER (source_type = 'batch') AS batch_count,
    count(*) FILTER (source_type = 'streaming') AS stream_count,
    coalesce(sum(amount_usd::DECIMAL(24, 4)) FILTER (source_type = 'batch'), 0)::DOUBLE AS batch_volume_usd,
    coalesce(sum(amount_usd::DECIMAL(24, 4)) FILTER (source_type = 'streaming'), 0)::DOUBLE AS stream_volume_usd,
    sum(is_suspicious)::BIGINT AS suspicious_count, sum(is_failed)::BIGINT AS failed_count
FROM ${unified_transactions_view}
WHERE customer_id IS NOT NULL
GROUP BY ALL
