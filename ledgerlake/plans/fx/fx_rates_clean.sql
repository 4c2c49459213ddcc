WITH typed AS (
    SELECT upper(trim(quote_currency)) AS currency,
        if(r.rate_date ~ '^\d{4}-\d\d-\d\d$', try_cast(r.rate_date AS DATE), NULL) AS rate_date,
        if(trim(exchange_rate) ~ '^[+-]?\d+(\.\d+)?([eE][+-]?\d\d?)?$', try_cast(exchange_rate AS DOUBLE), NULL) AS fx_rate,
        try_strptime(ingestion_ts, '%Y-%m-%d %H:%M:%S') AS received
    FROM fx_rates_raw r
)
SELECT currency, rate_date, fx_rate, (rate_date = max(rate_date) OVER (PARTITION BY currency))::INT AS is_latest
FROM typed
WHERE currency IS NOT NULL AND rate_date IS NOT NULL AND fx_rate > 0
QUALIFY row_number() OVER (PARTITION BY currency, rate_date ORDER BY received DESC, fx_rate DESC) = 1
