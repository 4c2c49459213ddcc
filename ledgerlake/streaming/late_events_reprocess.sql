WITH judged AS (
    SELECT *, date_trunc('hour', event_time) AS hour, coalesce(hour + INTERVAL 70 MINUTES <= max(event_time) OVER (
        ORDER BY coalesce(batch_num, 1e10) RANGE BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING
    ), false) AS is_lost
    FROM ${timed_events}
    WHERE event_time IS NOT NULL
),
shares AS (
    SELECT row(hour, currency, channel, alert_severity) AS grouped, count(*) FILTER (NOT is_lost) AS live_rows,
        count(*) FILTER (is_lost) AS recovered_rows,
        coalesce(sum(amount_usd::DECIMAL(24, 4)) FILTER (is_lost), 0)::DOUBLE AS recovered_volume_usd
    FROM judged
    GROUP BY 1
)
SELECT * EXCLUDE (grouped) FROM ${stream_hourly_kpi_live} JOIN shares ON grouped = row(window_start, currency, channel, alert_severity)
