"""Exchange rate jobs that run against a data directory or a lake."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from ledgerlake.plans.fx.rates import get_daily_rates, summarize_rates
from ledgerlake.plans.fx.revaluation import (
    convert_as_of,
    monthly_revaluation,
    rate_coverage,
)
from ledgerlake.plans.layers import open_layers


def fx_rates_clean(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return one valid rate per currency and day, flagging each currency's latest rate."""
    return get_daily_rates(open_layers(spark, data_dir).raw_rates)


def fx_rate_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the date range and rate statistics for each currency."""
    return summarize_rates(fx_rates_clean(spark, data_dir))


def fx_asof_enrichment(spark: SparkSession, data_dir: str) -> DataFrame:
    """Convert each transaction to USD at the latest rate on or before its date, which also covers weekends."""
    layers = open_layers(spark, data_dir)
    return convert_as_of(layers.silver, get_daily_rates(layers.raw_rates)).select(
        "transaction_id",
        "transaction_date",
        "currency",
        "amount",
        "rate_date",
        "fx_rate",
        "amount_usd_asof",
    )


def fx_revaluation_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare monthly booked USD volume with its value at the as-of rate and at the latest rate."""
    layers = open_layers(spark, data_dir)
    return monthly_revaluation(layers.silver, get_daily_rates(layers.raw_rates))


def fx_rate_coverage(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report how many transactions have a stale or missing rate, per currency."""
    layers = open_layers(spark, data_dir)
    return rate_coverage(layers.silver, get_daily_rates(layers.raw_rates))
