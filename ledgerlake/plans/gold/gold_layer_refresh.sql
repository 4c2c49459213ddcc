SELECT 'gold_fact_transactions' AS table_name, count(*) AS row_count, count(*) AS txn_count,
    sum(amount_usd::DECIMAL(24, 4))::DOUBLE AS volume_usd
FROM ${gold_fact_transactions}
UNION ALL
SELECT 'gold_daily_kpi', count(*), coalesce(sum(total_transactions), 0)::BIGINT, sum(total_volume_usd::DECIMAL(24, 4))
FROM ${gold_daily_kpi}
UNION ALL
SELECT 'gold_customer_360', count(*), coalesce(sum(total_txns), 0)::BIGINT, sum(total_volume::DECIMAL(24, 4))
FROM ${gold_customer_360}
UNION ALL
SELECT 'gold_risk_dashboard', count(*), coalesce(sum(total_txns), 0)::BIGINT, sum(total_volume::DECIMAL(24, 4))
FROM ${gold_risk_dashboard}
