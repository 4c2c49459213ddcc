WITH rated AS (
    SELECT e.*, rate_date, fx_rate,
        CASE WHEN amount_usd IS NOT NULL THEN 'given' WHEN amount IS NOT NULL AND e.currency = 'USD' THEN 'same_currency'
            WHEN amount IS NOT NULL AND fx_rate IS NOT NULL THEN 'converted' ELSE 'unknown' END AS usd_source
    FROM ${timed_events} e
    ASOF LEFT JOIN ${fx_rates_clean} r ON e.currency = r.currency AND e.event_time::DATE >= r.rate_date
)
SELECT event_id, event_ts, amount, currency,
    CASE usd_source WHEN 'given' THEN amount_usd WHEN 'same_currency' THEN amount WHEN 'converted'
        THEN sign(amount) * (((abs(amount) * 1e4)::HUGEINT * 2000000 // (fx_rate * 1e8)::HUGEINT + 1) // 2) / 100
    END AS amount_usd,
    usd_source, if(usd_source = 'converted', rate_date, NULL) AS rate_date
FROM rated
