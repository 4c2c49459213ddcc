SELECT *, customer_count / sum(customer_count) OVER (PARTITION BY from_rating) AS share
FROM (
    SELECT coalesce(a.risk_rating, 'Unknown') AS from_rating, coalesce(c.risk_rating, 'Unknown') AS to_rating,
        count(*) AS customer_count
    FROM ${customers_as_of_date} a
    JOIN ${silver_customers_scd2} c ON c.customer_id = a.customer_id AND c.is_current = 1
    GROUP BY ALL
)
