-- The rows and volume of the four gold tables over whatever the enclosing statement calls fact.
SELECT unnest(['gold_fact_transactions', 'gold_daily_kpi', 'gold_customer_360', 'gold_risk_dashboard']) AS table_name,
    unnest([
        count(*), count(DISTINCT (transaction_date, customer_segment, product_category)),
        count(DISTINCT (customer_id, customer_segment, customer_risk_rating, customer_country)),
        count(DISTINCT (transaction_date, customer_country, product_category))
    ]) AS row_count,
    sum(amount_usd::DECIMAL(24, 4))::DOUBLE AS volume_usd
FROM fact
