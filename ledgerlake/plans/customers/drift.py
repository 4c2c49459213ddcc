"""Detect drift between the customer dimension and its source CRM database."""

from __future__ import annotations

from datetime import datetime

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ledgerlake.functions.rules import concat_matching_names
from ledgerlake.plans.customers.dimension import (
    TRACKED_COLUMNS,
    to_export_format,
    get_current_versions,
    mask_and_clean_customers,
)


def detect_crm_drift(
    crm: DataFrame, customers: DataFrame, watermark: datetime
) -> DataFrame:
    """Return CRM customers that are missing from the dimension or differ in a tracked column.

    An incremental extract only picks up rows updated after ``watermark``. Rows whose ``updated_at``
    is null, or at or before the watermark, are flagged with ``needs_full_load``.
    """
    tracked = F.struct(*TRACKED_COLUMNS)
    source = mask_and_clean_customers(to_export_format(crm, watermark.date())).select(
        "customer_id", "updated_at", tracked.alias("source")
    )
    target = get_current_versions(customers).select(
        "customer_id", tracked.alias("stored")
    )
    changed_fields = concat_matching_names(
        {name: f"NOT source.{name} <=> stored.{name}" for name in TRACKED_COLUMNS}
    )
    drifted = source.join(target, "customer_id", "left").filter("NOT source <=> stored")
    return drifted.withColumn(
        "updated_at", F.col("updated_at").cast("timestamp_ntz")
    ).select(
        "customer_id",
        F.expr("IF(stored IS NULL, 'missing', 'outdated') AS drift"),
        F.when(F.isnotnull("stored"), changed_fields).alias("changed_fields"),
        "updated_at",
        F.expr(
            f"(updated_at > TIMESTAMP_NTZ'{watermark}') IS NOT TRUE AS needs_full_load"
        ),
    )
