WITH usable AS (
    SELECT * FROM transactions_raw WHERE transaction_id IS NOT NULL AND customer_id IS NOT NULL AND amount_usd IS NOT NULL
),
versions AS (SELECT transaction_id, count(*) AS versions FROM (SELECT DISTINCT * FROM usable) GROUP BY ALL),
counted AS (
    SELECT (SELECT count(*) FROM usable) AS raw_count, count(*) AS deduped_count,
        coalesce(sum(versions), 0)::BIGINT AS distinct_rows, count(*) FILTER (versions > 1) AS conflicting_ids
    FROM versions
)
SELECT raw_count, deduped_count, raw_count - deduped_count AS dupes_removed,
    round(10000 * dupes_removed / greatest(raw_count, 1)) / 100 AS dup_pct, raw_count - distinct_rows AS exact_repeats,
    conflicting_ids
FROM counted
