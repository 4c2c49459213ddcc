"""Entry points for running risk monitoring jobs on a data directory or a lake."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from ledgerlake.plans.gold.aggregates import risk_dashboard
from ledgerlake.plans.layers import open_layers
from ledgerlake.plans.risk import devices, monitoring
from ledgerlake.streaming.scoring import score


def risk_flag_rules(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare the bank's limit rule with the ledger's screening flag for each transaction."""
    layers = open_layers(spark, data_dir)
    return monitoring.apply_flag_rules(
        layers.silver, layers.customers, layers.products, layers.raw_transactions
    )


def batch_composite_score(spark: SparkSession, data_dir: str) -> DataFrame:
    """Backtest the streaming alert rule on historical ledger transactions."""
    return monitoring.replay_live_scoring(open_layers(spark, data_dir).silver)


def customer_velocity_24h(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the customer's transaction counts and volume for the 24 hours up to each transaction."""
    return monitoring.compute_velocity_24h(open_layers(spark, data_dir).silver)


def risk_rate_trend(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return rolling seven-day risk rates per country and category, which are less noisy than daily rates."""
    return monitoring.compute_weekly_trend(
        risk_dashboard(open_layers(spark, data_dir).fact)
    )


def shared_device_rings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find rings of customers transitively linked by shared devices, with each ring's alert count."""
    return devices.find_device_rings(score(open_layers(spark, data_dir).events))


def alert_proximity_hops(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the shared-device hops from each reachable customer to the nearest customer with a critical alert."""
    return devices.compute_hops_from_critical_alerts(
        score(open_layers(spark, data_dir).events)
    )
