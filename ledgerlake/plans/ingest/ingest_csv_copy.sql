SELECT file_name, count(fields) AS rows_copied, count(corrupt_record) AS rows_redirected,
    coalesce(sum(list_count(fields)), 0)::BIGINT AS filled_fields,
    coalesce(sum(length(array_to_string(fields, ''))), 0)::BIGINT AS field_chars
FROM (SELECT DISTINCT file_name FROM txn_csv_lines)
LEFT JOIN ${landed_records} USING (file_name)
GROUP BY ALL
