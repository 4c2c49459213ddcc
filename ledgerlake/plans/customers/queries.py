"""Entry points that run the customer dimension jobs on a data directory."""

from __future__ import annotations

from datetime import date, datetime, timedelta

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ledgerlake.defaults import BATCH_DATE, INGEST_RUN_TIME, LOOKBACK_DATE
from ledgerlake.lake import JobScopedLake
from ledgerlake.plans.customers import timeline
from ledgerlake.plans.customers.dimension import (
    upsert_customer_dimension,
    to_export_format,
    mask_and_clean_customers,
)
from ledgerlake.plans.customers.drift import detect_crm_drift
from ledgerlake.plans.layers import open_layers
from ledgerlake.session import run_concurrently
from ledgerlake.sources.inputs import read_input


def customers_masked(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return every exported customer row with PII masked and attributes cleaned."""
    return mask_and_clean_customers(open_layers(spark, data_dir).raw_customers)


def silver_customers_scd2(
    spark: SparkSession, data_dir: str, batch_date: date = BATCH_DATE
) -> DataFrame:
    """Write the SCD2 customer dimension from all exports to date, with one row per version."""
    lake = JobScopedLake.scratch(spark)
    upsert_customer_dimension(
        lake, open_layers(spark, data_dir).raw_customers, batch_date
    )
    return (
        lake.table("silver_customers")
        .read()
        .drop("silver_processed_ts", "silver_batch_date")
    )


def scd2_change_classes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Summarize dimension changes per export to help detect incomplete or rewritten exports."""
    layers = open_layers(spark, data_dir)
    return timeline.summarize_export_changes(layers.raw_customers, layers.customers)


def scd2_version_timeline(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return every customer version with its duration and changed attributes."""
    return timeline.build_version_timeline(open_layers(spark, data_dir).customers)


def customers_as_of_date(
    spark: SparkSession, data_dir: str, as_of_date: date = LOOKBACK_DATE
) -> DataFrame:
    """Return customer attributes as of the given date."""
    return timeline.get_versions_as_of(
        open_layers(spark, data_dir).customers, as_of_date
    ).select(
        "customer_id",
        "scd_version",
        "segment",
        "risk_rating",
        "kyc_status",
        "country",
        "credit_score",
        "annual_income_usd",
        "is_active",
        "scd_start_date",
        "scd_end_date",
    )


def risk_rating_migration(
    spark: SparkSession, data_dir: str, since: date = LOOKBACK_DATE
) -> DataFrame:
    """Return the risk rating migration matrix from ``since`` to the present."""
    return timeline.build_rating_migration(
        open_layers(spark, data_dir).customers, since
    )


def fact_point_in_time(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return transactions with point-in-time customer attributes and the current risk rating."""
    layers = open_layers(spark, data_dir)
    return timeline.join_customer_as_of(
        layers.fact, layers.customers, layers.raw_transactions
    )


def kyc_unverified_activity(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return customers who transacted while their KYC status was pending, expired or missing."""
    layers = open_layers(spark, data_dir)
    return timeline.summarize_unverified_activity(layers.silver, layers.customers)
