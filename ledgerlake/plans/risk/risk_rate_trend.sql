WITH days AS (SELECT * FROM ${gold_risk_dashboard}),
weeks AS (
    SELECT d.transaction_date, d.customer_country, d.product_category,
        (sum(e.total_txns) FILTER (e.transaction_date > d.transaction_date - 7))::BIGINT AS txns_7d,
        (sum(e.flagged_txns) FILTER (e.transaction_date > d.transaction_date - 7))::BIGINT AS flagged_7d,
        sum(e.total_txns) AS txns_14d, sum(e.flagged_txns) AS flagged_14d
    FROM days d
    JOIN days e ON e.customer_country IS NOT DISTINCT FROM d.customer_country
        AND e.product_category IS NOT DISTINCT FROM d.product_category
        AND e.transaction_date BETWEEN d.transaction_date - 13 AND d.transaction_date
    GROUP BY ALL
)
SELECT * EXCLUDE (txns_14d, flagged_14d), round(10000 * flagged_7d / txns_7d) / 100 AS risk_rate_7d,
    round(10000 * (flagged_14d - flagged_7d) / nullif(txns_14d - txns_7d, 0)) / 100 AS previous_rate_7d,
    CASE WHEN risk_rate_7d > 10 THEN 'CRITICAL' WHEN risk_rate_7d > 5 THEN 'HIGH' ELSE 'LOW' END AS risk_level_7d
FROM weeks
