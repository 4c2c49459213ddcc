"""SCD Type 2 customer dimension with PII masking."""
