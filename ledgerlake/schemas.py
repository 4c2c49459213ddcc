"""Explicit schemas for all inputs. No job relies on schema inference."""

from __future__ import annotations

from collections.abc import Iterable, Mapping

# Ledger transaction export columns, in file order.
TRANSACTION_COLUMNS = (
    "transaction_id",
    "customer_id",
    "product_id",
    "product_category",
    "transaction_date",
    "transaction_time",
    "transaction_ts",
    "amount",
    "currency",
    "amount_usd",
    "fee_charged",
    "net_amount_usd",
    "channel",
    "status",
    "country",
    "risk_flag",
    "is_international",
    "reference_number",
    "batch_date",
    "source_system",
    "ingestion_ts",
)
REQUIRED_TRANSACTION_COLUMNS = ("transaction_id", "customer_id", "amount_usd")

# Customer export columns, in file order.
CUSTOMER_COLUMNS = (
    "customer_id",
    "full_name",
    "email",
    "phone",
    "date_of_birth",
    "country",
    "country_code",
    "city",
    "segment",
    "risk_rating",
    "kyc_status",
    "kyc_verified_date",
    "kyc_expiry_date",
    "onboarding_date",
    "credit_score",
    "annual_income_usd",
    "is_active",
    "created_at",
    "updated_at",
    "source_system",
)

# Data types of the non-string customer columns in the CRM database.
CRM_TYPES = {
    "date_of_birth": "date",
    "kyc_verified_date": "date",
    "kyc_expiry_date": "date",
    "onboarding_date": "date",
    "credit_score": "int",
    "annual_income_usd": "decimal(15,2)",
    "is_active": "boolean",
    "created_at": "timestamp_ntz",
    "updated_at": "timestamp_ntz",
}

# Product master columns, in file order.
PRODUCT_COLUMNS = (
    "product_id",
    "product_name",
    "category",
    "sub_category",
    "base_currency",
    "min_transaction_amount",
    "max_transaction_amount",
    "fee_percentage",
    "risk_level",
    "is_active",
    "launched_date",
    "source_system",
)

# Daily exchange-rate export columns, in file order.
RATE_COLUMNS = (
    "rate_date",
    "base_currency",
    "quote_currency",
    "exchange_rate",
    "open_rate",
    "high_rate",
    "low_rate",
    "source",
    "ingestion_ts",
)

# Fields of a streaming payment event.
EVENT_FIELDS = {
    "event_id": "string",
    "event_type": "string",
    "customer_id": "string",
    "product_id": "string",
    "amount": "double",
    "amount_usd": "double",
    "currency": "string",
    "channel": "string",
    "status": "string",
    "risk_flag": "int",
    "is_international": "int",
    "device_id": "string",
    "ip_country": "string",
    "event_ts": "string",
    "batch_num": "int",
}

# Additional fields sent only by the newer event producer.
EXTENDED_EVENT_FIELDS = {
    "risk_score": "double",
    "is_flagged": "int",
    "partition_key": "string",
}

# Columns of the ingestion config, which lists the sources to ingest.
CONFIG_COLUMNS = (
    "source_table_or_file",
    "source_type",
    "target_container",
    "target_folder",
    "load_type",
    "watermark_column",
    "is_active",
)

WATERMARK_SCHEMA = "source_table string, last_watermark timestamp_ntz, is_active int, run_id string, rows_copied bigint"


def to_string_fields(columns: Iterable[str]) -> dict[str, str]:
    """Map each column name to the string type."""
    return dict.fromkeys(columns, "string")


def to_ddl(fields: Mapping[str, str]) -> str:
    """Build a DDL schema string from a mapping of column names to data types."""
    return ", ".join(
        f"{quoted(name)} {data_type}" for name, data_type in fields.items()
    )


def quoted(name: str) -> str:
    """Quote a name as a Spark SQL identifier."""
    return "`" + name.replace("`", "``") + "`"


INPUT_SCHEMAS = {
    "transactions_raw": to_ddl(to_string_fields(TRANSACTION_COLUMNS)),
    "txn_csv_lines": "file_name string, line_no bigint, file_date date, line string",
    "customers_raw": to_ddl(
        to_string_fields(CUSTOMER_COLUMNS) | {"snapshot_date": "date"}
    ),
    "crm_customers": to_ddl(to_string_fields(CUSTOMER_COLUMNS) | CRM_TYPES),
    "txn_events": to_ddl(EVENT_FIELDS),
    "event_lines": "file_name string, line_no bigint, line string",
    "products_raw": to_ddl(to_string_fields(PRODUCT_COLUMNS)),
    "fx_rates_raw": to_ddl(to_string_fields(RATE_COLUMNS)),
    "fx_responses": "request_date date, fetched_at timestamp_ntz, http_status int, body string",
    "ingest_config": to_ddl(to_string_fields(CONFIG_COLUMNS)),
    "ingest_watermarks": WATERMARK_SCHEMA,
}

# The unified view of batch and streaming transactions, and its projection from each source table.
UNIFIED_VIEW = "silver_transactions_unified"
_UNIFIED_COLUMNS = (
    "customer_id",
    "product_id",
    "amount_usd",
    "currency",
    "channel",
    "status_clean",
    "is_completed",
    "is_failed",
    "is_suspicious",
    "anomaly_score",
)
UNIFIED_PROJECTIONS = {
    "silver_transactions": (
        "transaction_id AS event_id",
        *_UNIFIED_COLUMNS,
        "silver_batch_date AS batch_date",
        "'batch' AS source_type",
        "silver_processed_ts AS processed_ts",
    ),
    "silver_transactions_stream": (
        "event_id",
        *_UNIFIED_COLUMNS,
        "stream_batch_date AS batch_date",
        "'streaming' AS source_type",
        "stream_processed_ts AS processed_ts",
    ),
}
