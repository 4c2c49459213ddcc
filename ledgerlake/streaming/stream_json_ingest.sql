SELECT * EXCLUDE (risk_score, is_flagged, partition_key, raw_line, reason) FROM ${landed_events} WHERE reason IS NULL
