SELECT delivery_value AS delivery_date,
    CASE WHEN NOT is_usable THEN 'rejected' WHEN place > 1 THEN 'duplicate'
        WHEN status_clean = 'UNKNOWN' THEN 'unknown_status' ELSE 'in_fact' END AS outcome,
    count(*) AS row_count, sum(usd_value::DECIMAL(24, 4))::DOUBLE AS volume_usd
FROM ${ranked_transactions}
GROUP BY ALL
