WITH answers AS (
    SELECT request_date, fetched_at, json_extract(if(json_valid(body), body, NULL), '$.rates') AS rates
    FROM fx_responses
    WHERE http_status = 200
),
entries AS (SELECT *, unnest(json_keys(rates)) AS code FROM answers),
quotes AS (SELECT *, json_extract(rates, '/' || code) AS quote FROM entries)
SELECT request_date AS rate_date, code AS quote_currency, try_cast(quote AS DOUBLE) AS exchange_rate, fetched_at
FROM quotes
WHERE json_type(quote) IN ('DOUBLE', 'BIGINT', 'UBIGINT') AND exchange_rate > 0
QUALIFY row_number() OVER (PARTITION BY request_date, code ORDER BY fetched_at DESC, exchange_rate DESC) = 1
