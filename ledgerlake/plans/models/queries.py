"""Entry points for training and applying models on a data directory."""

from __future__ import annotations

from datetime import date

from pyspark.sql import DataFrame, SparkSession

from ledgerlake.defaults import (
    BATCH_DATE,
    CHURN_CUTOFF_DATE,
    FORECAST_ORIGIN,
    RISK_MODEL_SPLIT_DATE,
)
from ledgerlake.lake import JobScopedLake
from ledgerlake.plans.gold.aggregates import customer_value
from ledgerlake.plans.layers import open_layers
from ledgerlake.plans.models import churn, event_anomalies, risk_flags
from ledgerlake.plans.models.forecast import forecast_daily_counts
from ledgerlake.plans.models.value_clusters import cluster_customers
from ledgerlake.sources.inputs import read_input, stream_input


def risk_flag_model(
    spark: SparkSession, data_dir: str, split: date = RISK_MODEL_SPLIT_DATE
) -> DataFrame:
    """Train on transactions before ``split`` and predict the flag probability for those on or after it."""
    lake = JobScopedLake.scratch(spark)
    risk_flags.train_and_test(lake, open_layers(spark, data_dir).fact, split)
    return lake.table("gold_risk_flag_scores").read()


def churn_model(
    spark: SparkSession, data_dir: str, cut_off: date = CHURN_CUTOFF_DATE
) -> DataFrame:
    """Return each customer's probability of 90 days of inactivity after ``cut_off``, with the actual outcome."""
    lake = JobScopedLake.scratch(spark)
    churn.train_and_evaluate(lake, open_layers(spark, data_dir).activity, cut_off)
    return lake.table("gold_churn_scores").read()


def customer_value_clusters(
    spark: SparkSession, data_dir: str, today: date = BATCH_DATE
) -> DataFrame:
    """Segment customers into five clusters, as an alternative to rule-based value tiers."""
    return cluster_customers(
        customer_value(open_layers(spark, data_dir).activity, today)
    )


def daily_transactions_forecast(
    spark: SparkSession, data_dir: str, origin: date = FORECAST_ORIGIN
) -> DataFrame:
    """Forecast two weeks of daily transaction counts per category, with actuals and a last-week baseline."""
    return forecast_daily_counts(open_layers(spark, data_dir).activity, origin)


def event_anomaly_model(
    spark: SparkSession, data_dir: str, until: date = BATCH_DATE
) -> DataFrame:
    """Fit customer behaviour profiles on events before ``until`` and score the whole stream against them."""
    lake = JobScopedLake.scratch(spark)
    profiles = event_anomalies.fit_behaviour_profiles(
        lake, read_input(spark, data_dir, "txn_events"), until
    )
    event_anomalies.start_scoring(
        lake, stream_input(spark, data_dir, "txn_events"), profiles
    ).awaitTermination()
    return lake.table("gold_event_anomalies").read()
