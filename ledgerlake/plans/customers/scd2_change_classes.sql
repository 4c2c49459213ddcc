WITH versions AS (SELECT * FROM ${silver_customers_scd2}),
exports AS (SELECT snapshot_date, count(DISTINCT customer_id) AS present FROM customers_raw GROUP BY ALL),
counted AS (
    SELECT snapshot_date, present,
        count(*) FILTER (scd_start_date = snapshot_date AND scd_version = 1) AS new_count,
        count(*) FILTER (scd_start_date = snapshot_date AND scd_version > 1) AS changed_count,
        count(customer_id) AS total_records, count(DISTINCT customer_id) AS current_records
    FROM exports
    LEFT JOIN versions ON scd_start_date <= snapshot_date
    GROUP BY ALL
)
SELECT snapshot_date, new_count, changed_count, present - new_count - changed_count AS unchanged_count,
    current_records - present AS absent_count, total_records, current_records
FROM counted
