SELECT transaction_id, coalesce(s.amount, 0) AS amount, coalesce(s.amount_usd, 0) AS amount_usd,
    coalesce(s.fee_charged, 0) AS fee_charged, coalesce(s.net_amount_usd, 0) AS net_amount_usd,
    concat_ws(',', if(s.amount IS NULL, 'amount', NULL), if(s.amount_usd IS NULL, 'amount_usd', NULL),
        if(s.fee_charged IS NULL, 'fee_charged', NULL), if(s.net_amount_usd IS NULL, 'net_amount_usd', NULL)
    ) AS defaulted_fields
FROM ${silver_transactions} s
