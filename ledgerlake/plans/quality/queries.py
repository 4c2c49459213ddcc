"""Entry points for running data quality reports on a data directory or a lake."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from ledgerlake.lake import JobScopedLake
from ledgerlake.plans.layers import open_layers
from ledgerlake.plans.quality import profiles
from ledgerlake.plans.quality.corrections import compute_correction_impact
from ledgerlake.plans.quality.reconciliation import find_orphan_keys, reconcile


def duplicate_rate_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count duplicate raw transactions and the ids with conflicting versions."""
    return profiles.compute_duplicate_rate(
        open_layers(spark, data_dir).raw_transactions
    )


def correction_impact_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report the fields the ledger corrects after the first export, with the delay and USD impact."""
    return compute_correction_impact(open_layers(spark, data_dir).raw_transactions)


def cast_failure_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report values that become null when cast, per column, for follow-up with the data provider."""
    return profiles.summarize_cast_failures(
        open_layers(spark, data_dir).raw_transactions
    )


def transaction_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Profile raw transactions per raw status value and overall."""
    return profiles.profile_transactions(open_layers(spark, data_dir).raw_transactions)


def event_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Profile each batch of streaming events."""
    return profiles.profile_events(open_layers(spark, data_dir).events)


def late_arrival_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report how late each batch's rows arrive and how many published dates they affect."""
    return profiles.summarize_late_arrivals(
        open_layers(spark, data_dir).raw_transactions
    )


def orphan_keys_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report customer and product ids without a dimension row, with their transaction volume."""
    layers = open_layers(spark, data_dir)
    # Every raw customer has a version in the dimension, so use the raw ids and skip building the history.
    return find_orphan_keys(layers.silver, layers.raw_customers, layers.products)


def layer_reconciliation(spark: SparkSession, data_dir: str) -> DataFrame:
    """Reconcile each batch's row counts and USD volume from raw input to the fact table."""
    return reconcile(open_layers(spark, data_dir).raw_transactions)
