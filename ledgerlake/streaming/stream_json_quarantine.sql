SELECT source_file, raw_line, reason FROM ${landed_events} WHERE reason IS NOT NULL
