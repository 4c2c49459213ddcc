"""Risk rules and trends over the batch history."""

from __future__ import annotations

from pyspark.sql import DataFrame

from ledgerlake.functions import rules
from ledgerlake.functions.money import (
    exceeds_percent,
    amount_from_parts_sql,
    percentage,
    remainder_sql,
    whole_cents_sql,
)
from ledgerlake.functions.parsing import read_number
from ledgerlake.operators.lookup import lookup_join
from ledgerlake.operators.trailing import add_rolling_sums
from ledgerlake.plans.customers.dimension import get_current_versions

# A transaction is flagged above this amount, or for a high-risk customer above this percentage of the product's limit.
ABSOLUTE_LIMIT = 500_000
PRODUCT_LIMIT_PERCENT = 85

_SECONDS_PER_DAY = 24 * 60 * 60


def apply_flag_rules(
    silver_df: DataFrame,
    customers_df: DataFrame,
    products_df: DataFrame,
    traffic: DataFrame | None = None,
) -> DataFrame:
    """Apply the limit and international rules, and mark transactions whose source flag differs from the limit rule.

    Limits apply to the amount in the transaction's own currency.
    """
    high_risk_df = (
        get_current_versions(customers_df)
        .filter("risk_rating = 'High'")
        .selectExpr("customer_id", "true AS high_risk")
    )
    limits_df = products_df.select(
        "product_id", read_number("max_transaction_amount").alias("product_limit")
    )
    for join_key, dimension_df in (
        ("customer_id", high_risk_df),
        ("product_id", limits_df),
    ):
        silver_df = lookup_join(
            silver_df,
            dimension_df,
            [join_key],
            spread_by="transaction_id",
            traffic=traffic,
        )
    flagged_df = silver_df.withColumn(
        "near_limit", exceeds_percent("amount", PRODUCT_LIMIT_PERCENT, "product_limit")
    ).select(
        "transaction_id",
        "risk_flag",
        rules.flag(f"amount > {ABSOLUTE_LIMIT} OR (near_limit AND high_risk)").alias(
            "rule_flag"
        ),
        rules.flag("currency <> 'USD'").alias("rule_international"),
    )
    return flagged_df.withColumn(
        "flag_differs", rules.flag("coalesce(risk_flag, 0) <> rule_flag")
    )


def replay_live_scoring(silver_df: DataFrame) -> DataFrame:
    """Compute the score, alert flag and severity each transaction would have received as a streaming event."""
    scored_df = silver_df.withColumn(
        "composite_score",
        rules.composite_score("risk_flag", "amount_usd", "is_international"),
    )
    return scored_df.select(
        "transaction_id",
        "customer_id",
        "amount_usd",
        "is_suspicious",
        "composite_score",
        rules.alert_flag("composite_score").alias("would_alert"),
        rules.alert_severity("amount_usd", "composite_score").alias("alert_severity"),
    )


def compute_velocity_24h(silver_df: DataFrame) -> DataFrame:
    """Compute the customer's rolling 24-hour count, volume and suspicious count for each timestamped transaction."""
    measures = {
        "txn_count_24h": "1",
        "cents": whole_cents_sql("amount_usd"),
        "rest": remainder_sql("amount_usd"),
        "suspicious_count_24h": "is_suspicious",
    }
    return add_rolling_sums(
        silver_df, "customer_id", "transaction_ts", _SECONDS_PER_DAY, measures
    ).selectExpr(
        "transaction_id",
        "customer_id",
        "transaction_ts",
        "txn_count_24h",
        f"{amount_from_parts_sql('cents', 'rest')} AS volume_usd_24h",
        "suspicious_count_24h",
    )


def compute_weekly_trend(dashboard_df: DataFrame) -> DataFrame:
    """Compute the rolling seven-day risk rate and the rate for the preceding seven days.

    The dashboard has one row per country, category and day, so each window partition is bounded by the number of days.
    """

    def rolling_sum_sql(column: str, start_days_ago: int, end_days_ago: int) -> str:
        window_spec = "PARTITION BY customer_country, product_category ORDER BY unix_date(transaction_date)"
        return f"sum({column}) OVER ({window_spec} RANGE BETWEEN {start_days_ago} PRECEDING AND {end_days_ago} PRECEDING)"

    keys = ("transaction_date", "customer_country", "product_category")
    rolling_df = dashboard_df.filter("transaction_date IS NOT NULL").selectExpr(
        *keys,
        f"{rolling_sum_sql('total_txns', 6, 0)} AS txns_7d",
        f"{rolling_sum_sql('flagged_txns', 6, 0)} AS flagged_7d",
        f"{rolling_sum_sql('total_txns', 13, 7)} AS txns_before",
        f"{rolling_sum_sql('flagged_txns', 13, 7)} AS flagged_before",
    )
    risk_rates_df = rolling_df.select(
        *keys,
        "txns_7d",
        "flagged_7d",
        percentage("flagged_7d", "txns_7d").alias("risk_rate_7d"),
        percentage("flagged_before", "txns_before").alias("previous_rate_7d"),
    )
    return risk_rates_df.withColumn(
        "risk_level_7d", rules.level("risk_rate_7d", rules.FLAG_RATE_LEVELS)
    )
