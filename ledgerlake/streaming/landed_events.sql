-- Each non-blank line of the landed event files, with its fields and the reason to reject it.
WITH parsed AS (
    SELECT file_name AS source_file, line AS raw_line, if(json_valid(line), line, NULL)::JSON AS j
    FROM event_lines
    WHERE trim(line, ' ') <> ''
)
SELECT j ->> 'event_id' AS event_id, j ->> 'event_type' AS event_type, j ->> 'customer_id' AS customer_id,
    j ->> 'product_id' AS product_id, try_cast((j -> 'amount')::VARCHAR AS DOUBLE) AS amount,
    try_cast((j -> 'amount_usd')::VARCHAR AS DOUBLE) AS amount_usd, j ->> 'currency' AS currency,
    j ->> 'channel' AS channel, j ->> 'status' AS status, try_cast((j -> 'risk_flag')::VARCHAR AS INT) AS risk_flag,
    try_cast((j -> 'is_international')::VARCHAR AS INT) AS is_international, j ->> 'device_id' AS device_id,
    j ->> 'ip_country' AS ip_country, j ->> 'event_ts' AS event_ts,
    try_cast((j -> 'batch_num')::VARCHAR AS INT) AS batch_num, try_cast((j -> 'risk_score')::VARCHAR AS DOUBLE) AS risk_score,
    try_cast((j -> 'is_flagged')::VARCHAR AS INT) AS is_flagged, j ->> 'partition_key' AS partition_key,
    source_file, raw_line,
    CASE WHEN json_type(j) IS DISTINCT FROM 'OBJECT' THEN 'malformed_json' WHEN event_id IS NULL THEN 'missing_event_id'
        WHEN customer_id IS NULL THEN 'missing_customer_id' END AS reason
FROM parsed
