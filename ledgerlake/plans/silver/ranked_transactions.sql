-- Typed transactions with their place among the usable versions of their id.
SELECT *,
    row_number() OVER (
        PARTITION BY is_usable, transaction_id
        ORDER BY export_value DESC, customer_id DESC, product_id DESC, product_category DESC, transaction_date DESC,
            transaction_time DESC, transaction_ts DESC, amount DESC, currency DESC, amount_usd DESC, fee_charged DESC,
            net_amount_usd DESC, channel DESC, status DESC, country DESC, risk_flag DESC, is_international DESC,
            reference_number DESC, batch_date DESC, source_system DESC, ingestion_ts DESC
    ) AS place
FROM ${typed_transactions}
