WITH lines AS (
    SELECT 'transactions' AS entity, file_name, line FROM txn_csv_lines
    UNION ALL
    SELECT 'events', file_name, line FROM event_lines
)
SELECT entity, file_name, if(file_name IS NULL, 'MISSING', 'STAGED') AS status, nullif(count(line), 0) AS line_count,
    sum(strlen(line) + 1)::BIGINT AS size_bytes
FROM (VALUES ('transactions'), ('events'), ('customers')) expected(entity)
LEFT JOIN lines USING (entity)
GROUP BY ALL
