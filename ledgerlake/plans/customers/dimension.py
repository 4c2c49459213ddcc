"""Mask PII in customer exports and maintain their SCD Type 2 history."""

from __future__ import annotations

import logging
from dataclasses import dataclass
from datetime import date

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ledgerlake.functions.masking import (
    tokenize_birth_date,
    fingerprint,
    mask_email,
    mask_phone,
)
from ledgerlake.functions.parsing import read_integer, read_number, parse_timestamp_ntz
from ledgerlake.lake import Lake
from ledgerlake.operators.dedup import deduplicate_with_bitmap
from ledgerlake.operators.history import SCD_COLUMNS, build_scd2_versions
from ledgerlake.schemas import CUSTOMER_COLUMNS
from ledgerlake.sources.tables import Table

log = logging.getLogger(__name__)

# A change to any of these columns creates a new SCD2 version.
TRACKED_COLUMNS = (
    "segment",
    "risk_rating",
    "kyc_status",
    "credit_score",
    "annual_income_usd",
    "is_active",
)

_TRIMMED_COLUMNS = ("segment", "risk_rating", "kyc_status", "country")


@dataclass(frozen=True)
class DimensionCounts:
    total_records: int
    current_records: int


def mask_and_clean_customers(exports: DataFrame) -> DataFrame:
    """Mask email and phone, tokenize the birth date, and trim and cast the attributes."""
    masked = exports.withColumns(
        {
            "email": mask_email("email"),
            "phone": mask_phone("phone"),
            "dob_token": tokenize_birth_date("date_of_birth", "customer_id"),
            "credit_score": read_integer("credit_score"),
            "annual_income_usd": read_number("annual_income_usd"),
            "is_active": read_integer("is_active"),
            **{name: F.trim(name) for name in _TRIMMED_COLUMNS},
        }
    )
    output_columns = [name for name in CUSTOMER_COLUMNS if name != "date_of_birth"]
    return masked.selectExpr(*output_columns, "dob_token", "snapshot_date")


def build_customer_history(
    exports: DataFrame, current_versions: DataFrame | None = None
) -> DataFrame:
    """Build masked SCD2 versions from raw exports, optionally continuing from stored ``current_versions``.

    Each export is deduplicated by customer, keeping the latest update. Ties go to the greatest raw string values.
    """
    valid_exports = exports.filter("customer_id IS NOT NULL")
    dedup_order = [parse_timestamp_ntz("updated_at"), *CUSTOMER_COLUMNS[1:]]
    snapshots = mask_and_clean_customers(
        deduplicate_with_bitmap(
            valid_exports, ["customer_id", "snapshot_date"], dedup_order
        )
    )
    versions = build_scd2_versions(
        snapshots, "customer_id", TRACKED_COLUMNS, current_versions
    )
    # Add zero to normalize -0.0 to 0.0. The values are equal but would hash differently.
    versions = versions.withColumn(
        "annual_income_usd", F.expr("annual_income_usd + 0D")
    )
    attribute_columns = [name for name in versions.columns if name not in SCD_COLUMNS]
    hashed = versions.withColumn("change_hash", fingerprint(*TRACKED_COLUMNS))
    return hashed.selectExpr(*attribute_columns, "change_hash", *SCD_COLUMNS)


def to_export_format(extract: DataFrame, snapshot_date: date) -> DataFrame:
    """Cast a typed CRM extract to the raw export schema so that the same transformations apply."""
    cast_exprs = [
        f"STRING({'INT(is_active)' if name == 'is_active' else name}) AS {name}"
        for name in CUSTOMER_COLUMNS
    ]
    return extract.selectExpr(*cast_exprs, f"DATE'{snapshot_date}' AS snapshot_date")


def upsert_customer_dimension(
    lake: Lake, exports: DataFrame, batch_date: date
) -> DimensionCounts:
    """Upsert full or partial exports into ``silver_customers``, creating it on the first run.

    Only current versions are read and rewritten. Expired versions are appended without rewriting
    existing history. The commit is atomic, so each customer always has exactly one current version.
    """
    table = lake.table("silver_customers")
    current_partition = [(1,)]
    versions = build_customer_history(
        exports, table.read(current_partition) if table.exists() else None
    )
    table.replace_partitions(stamped(versions, batch_date), current_partition)
    return count_dimension_records(table)


def stamped(versions: DataFrame, batch_date: date) -> DataFrame:
    audit_columns = {
        "silver_processed_ts": F.current_timestamp(),
        "silver_batch_date": F.lit(batch_date.isoformat()),
    }
    return versions.withColumns(audit_columns)


def count_dimension_records(table: Table) -> DimensionCounts:
    counts = DimensionCounts(
        *table.read().selectExpr("count(*)", "count_if(is_current = 1)").first()
    )
    log.info("%s: %s", table.name, counts)
    return counts


def get_current_versions(customers: DataFrame) -> DataFrame:
    return customers.filter("is_current = 1")
