"""Silver transactions: one typed, currency-converted and scored row per transaction."""
