SELECT currency, count(*) AS trading_days, min(rate_date) AS first_date, max(rate_date) AS last_date,
    min(fx_rate) AS min_rate, max(fx_rate) AS max_rate, avg(fx_rate) AS mean_rate
FROM ${fx_rates_clean}
GROUP BY currency
