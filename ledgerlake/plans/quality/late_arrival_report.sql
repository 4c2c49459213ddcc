SELECT delivery_value AS delivery_date, count(*) AS row_count, count(*) FILTER (lag_days > 0) AS late_count,
    max(lag_days)::INT AS max_lag_days, count(DISTINCT date_value) FILTER (lag_days > 0) AS days_reopened,
    (sum(usd_value::DECIMAL(24, 4)) FILTER (lag_days > 0))::DOUBLE AS late_volume_usd
FROM (SELECT *, delivery_value - date_value AS lag_days FROM ${typed_transactions})
WHERE lag_days IS NOT NULL
GROUP BY ALL
