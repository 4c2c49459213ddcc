"""Fact table aggregates. All of them use partial aggregation to reduce rows before the shuffle."""

from __future__ import annotations

from collections.abc import Mapping
from datetime import date

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from ledgerlake.functions import rules
from ledgerlake.functions.dates import is_weekend
from ledgerlake.functions.money import mean, percentage, total, sum_or_zero

# Exclusive lower bounds for value tiers (lifetime USD volume) and churn risk tiers (days since the last transaction).
VALUE_TIERS = {"HIGH": 500_000, "MEDIUM": 100_000}
CHURN_RISK_TIERS = {"HIGH": 90, "MEDIUM": 30}


def _with_suspicious_flag(fact: DataFrame) -> DataFrame:
    return fact.withColumn(
        "is_suspicious", rules.ledger_suspicious_flag("risk_flag", "amount_usd")
    )


def _daily_measures() -> list[Column]:
    return [
        F.expr("count(*) AS total_transactions"),
        F.expr("sum(is_completed) AS completed_count"),
        F.expr("sum(is_failed) AS failed_count"),
        total("amount_usd").alias("total_volume_usd"),
        mean("amount_usd").alias("avg_txn_value"),
        F.expr("count(DISTINCT customer_id) AS unique_customers"),
        percentage("sum(is_completed)", "count(*)").alias("success_rate"),
    ]


def daily_kpi(fact: DataFrame) -> DataFrame:
    """Aggregate volume, status counts and distinct customers by day, customer segment and product category."""
    grouped = fact.groupBy(
        "transaction_date",
        "txn_year",
        "txn_month",
        "customer_segment",
        "product_category",
    )
    return grouped.agg(*_daily_measures())


def daily_summary(fact: DataFrame) -> DataFrame:
    """Break the daily KPIs down further by country, adding net volume and risk counts."""
    grouped = _with_suspicious_flag(fact).groupBy(
        "transaction_date", "customer_segment", "product_category", "customer_country"
    )
    return grouped.agg(
        *_daily_measures(),
        F.expr("max(amount_usd) AS max_txn_value"),
        total("net_amount_usd").alias("net_volume_usd"),
        F.expr("count_if(is_international = 1) AS international_count"),
        F.expr("sum(is_suspicious) AS suspicious_count"),
    )


def customer_360(fact: DataFrame) -> DataFrame:
    """Aggregate each customer's lifetime activity and assign a risk level based on volume."""
    profile_cols = (
        "customer_id",
        "customer_segment",
        "customer_risk_rating",
        "customer_country",
    )
    totals = (
        _with_suspicious_flag(fact)
        .groupBy(*profile_cols)
        .agg(
            F.expr("count(*) AS total_txns"),
            total("amount_usd").alias("total_volume"),
            mean("amount_usd").alias("avg_txn"),
            F.expr("max(transaction_date) AS last_txn_date"),
            F.expr("sum(is_suspicious) AS suspicious_count"),
        )
    )
    return totals.withColumn(
        "risk_level", rules.level("total_volume", rules.VOLUME_LEVELS)
    )


def risk_dashboard(fact: DataFrame) -> DataFrame:
    """Compute the suspicious transaction rate by day, customer country and product category."""
    daily_risk = (
        _with_suspicious_flag(fact)
        .groupBy("transaction_date", "customer_country", "product_category")
        .agg(
            F.expr("count(*) AS total_txns"),
            F.expr("sum(is_suspicious) AS flagged_txns"),
            total("amount_usd").alias("total_volume"),
            F.expr("avg(anomaly_score) AS avg_risk_score"),
            percentage("sum(is_suspicious)", "count(*)").alias("risk_rate"),
        )
    )
    return daily_risk.withColumn(
        "risk_level", rules.level("risk_rate", rules.FLAG_RATE_LEVELS)
    )


def weekend_kpi(fact: DataFrame) -> DataFrame:
    """Compute weekday and weekend KPIs by quarter and channel."""
    with_date_parts = fact.filter("transaction_date IS NOT NULL").withColumns(
        {
            "txn_quarter": F.quarter("transaction_date"),
            "is_weekend": is_weekend("transaction_date"),
        }
    )
    return with_date_parts.groupBy(
        "txn_year", "txn_quarter", "is_weekend", "channel"
    ).agg(
        F.expr("count(*) AS txn_count"),
        F.expr("count(DISTINCT transaction_date) AS active_days"),
        total("amount_usd").alias("volume_usd"),
        percentage("sum(is_completed)", "count(*)").alias("success_rate"),
    )


def customer_value(
    fact: DataFrame,
    as_of_date: date,
    value_tiers: Mapping[str, float] = VALUE_TIERS,
    churn_risk_tiers: Mapping[str, float] = CHURN_RISK_TIERS,
) -> DataFrame:
    """Tier customers by lifetime value and inactivity. Customers with no dated transaction get a high churn risk."""
    totals = fact.groupBy("customer_id").agg(
        F.expr("count(*) AS total_txns"),
        sum_or_zero("amount_usd").alias("lifetime_value_usd"),
        F.expr("max(transaction_date) AS last_txn_date"),
        F.expr(f"datediff(DATE'{as_of_date}', max(transaction_date)) AS days_inactive"),
    )
    churn_risk = F.when(F.isnull("days_inactive"), "HIGH").otherwise(
        rules.level("days_inactive", churn_risk_tiers)
    )
    return totals.withColumns(
        {
            "value_tier": rules.level("lifetime_value_usd", value_tiers),
            "churn_risk": churn_risk,
        }
    )


def top_customers(fact: DataFrame, top_n: int = 10) -> DataFrame:
    """Return the top customers by completed volume for each month and segment.

    Spark applies the rank limit in each task before the window shuffle, so no single partition
    has to hold all of a segment's customers.
    """
    partition_cols = ("txn_year", "txn_month", "customer_segment")
    completed = fact.filter(
        "is_completed = 1 AND transaction_date IS NOT NULL AND amount_usd IS NOT NULL"
    )
    volumes = completed.groupBy(*partition_cols, "customer_id").agg(
        total("amount_usd").alias("volume_usd"), F.expr("count(*) AS txn_count")
    )
    rank = f"row_number() OVER (PARTITION BY {', '.join(partition_cols)} ORDER BY volume_usd DESC, customer_id)"
    ranked = volumes.selectExpr(
        *partition_cols,
        f"{rank} AS volume_rank",
        "customer_id",
        "volume_usd",
        "txn_count",
    )
    return ranked.filter(f"volume_rank <= {top_n}")
