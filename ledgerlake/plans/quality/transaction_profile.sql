SELECT grouping(status)::INT AS is_total, status, count(*) AS row_count, min(date_value) AS first_date,
    max(date_value) AS last_date, sum(usd_value::DECIMAL(24, 4))::DOUBLE AS volume_usd,
    count(*) FILTER (flag_value = 1) AS flagged_count, count(DISTINCT product_category) AS category_count
FROM ${typed_transactions}
GROUP BY ROLLUP (status)
