"""Ingestion of database tables, files and the exchange rate feed into the bronze layer."""
