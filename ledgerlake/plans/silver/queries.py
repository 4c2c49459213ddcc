"""Entry points for running silver transaction jobs on a data directory."""

from __future__ import annotations

from datetime import date

from pyspark.sql import DataFrame, SparkSession

from ledgerlake.defaults import BATCH_DATE, DELIVERY_START
from ledgerlake.lake import JobScopedLake
from ledgerlake.plans.layers import open_layers
from ledgerlake.plans.silver import jobs
from ledgerlake.plans.silver.amounts import (
    fill_missing_amounts,
    compute_list_price_fees,
)
from ledgerlake.plans.silver.transactions import split_by_batch_date
from ledgerlake.sources.inputs import read_input
from ledgerlake.sources.replay import restored_landing


def silver_transactions(
    spark: SparkSession,
    data_dir: str,
    batch_date: date = BATCH_DATE,
    strict: bool = False,
) -> DataFrame:
    """Rebuild the silver table: one typed, currency-converted and scored row per transaction."""
    layers = open_layers(spark, data_dir)
    lake = JobScopedLake.scratch(spark)
    jobs.rebuild(lake, layers.raw_transactions, layers.raw_rates, batch_date, strict)
    return lake.table("silver_transactions").read().drop(*jobs.AUDIT_COLUMNS)


def silver_upsert(
    spark: SparkSession,
    data_dir: str,
    delivery_start: date = DELIVERY_START,
    batch_date: date = BATCH_DATE,
) -> DataFrame:
    """Upsert recent batches into the stored history and return each transaction with its merge action."""
    layers = open_layers(spark, data_dir)
    lake = JobScopedLake.for_merges(spark)
    history_df, updates_df = split_by_batch_date(
        layers.raw_transactions, delivery_start
    )
    jobs.rebuild(lake, history_df, layers.raw_rates, batch_date)
    jobs.upsert_batch(lake, updates_df, layers.raw_rates, batch_date)
    return (
        lake.table("silver_transactions")
        .read()
        .drop("silver_processed_ts")
        .fillna({"merge_action": "KEPT"})
    )


def silver_null_safe_amounts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the silver monetary columns with nulls replaced by zero, listing the defaulted fields."""
    return fill_missing_amounts(open_layers(spark, data_dir).silver)


def fee_net_recompute(spark: SparkSession, data_dir: str) -> DataFrame:
    """Recompute fees and net amounts from list prices and compare with the fees charged."""
    layers = open_layers(spark, data_dir)
    return compute_list_price_fees(layers.silver, layers.products)
