WITH versions AS (SELECT * FROM ${silver_history_and_delivery}),
touched AS (SELECT DISTINCT transaction_date AS day, 1 AS refreshed FROM versions WHERE wins = is_delivered),
fact AS (
    SELECT s.* REPLACE (coalesce(p.category, s.product_category) AS product_category),
        coalesce(c.segment, 'Unknown') AS customer_segment
    FROM versions s
    LEFT JOIN ${silver_customers_scd2} c ON c.customer_id = s.customer_id AND c.is_current = 1
    LEFT JOIN products_raw p ON p.product_id = s.product_id
    WHERE wins AND status_clean <> 'UNKNOWN'
)
SELECT k.*, coalesce(refreshed, 0) AS refreshed
FROM ${daily_kpi_of_fact} k
LEFT JOIN touched ON touched.day IS NOT DISTINCT FROM k.transaction_date
