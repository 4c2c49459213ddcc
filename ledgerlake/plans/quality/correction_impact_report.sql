WITH versions AS (
    SELECT *, place = count(*) OVER (PARTITION BY transaction_id) AS is_first FROM ${ranked_transactions} WHERE is_usable
),
cells AS (
    FROM versions UNPIVOT INCLUDE NULLS (text FOR field IN (
        customer_id, product_id, product_category, transaction_date, transaction_time, transaction_ts, amount, currency,
        amount_usd, fee_charged, net_amount_usd, channel, status, country, risk_flag, is_international
    ))
),
changes AS (
    SELECT transaction_id, string_agg(field, ',' ORDER BY list_position([
            'customer_id', 'product_id', 'product_category', 'transaction_date', 'transaction_time', 'transaction_ts',
            'amount', 'currency', 'amount_usd', 'fee_charged', 'net_amount_usd', 'channel', 'status', 'country',
            'risk_flag', 'is_international'
        ], field)) AS changed_fields,
        any_value(round(w.usd_value::DECIMAL(24, 4) - f.usd_value::DECIMAL(24, 4), 2)) AS change,
        any_value((epoch_us(w.export_value) - epoch_us(f.export_value)) // 3600000000) AS delay_hours
    FROM cells w
    JOIN cells f USING (transaction_id, field)
    WHERE w.place = 1 AND f.is_first AND w.text IS DISTINCT FROM f.text
    GROUP BY transaction_id
)
SELECT changed_fields, count(*) AS txn_count, coalesce(sum(change), 0)::DOUBLE AS net_change_usd,
    max(delay_hours) AS max_delay_hours
FROM changes
GROUP BY ALL
