"""Revaluation of transactions in USD at the rate as of the transaction date."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ledgerlake.functions.money import convert, difference, total, sum_or_zero
from ledgerlake.plans.fx.rates import with_rate_as_of


def convert_as_of(silver: DataFrame, rates: DataFrame) -> DataFrame:
    """Return silver rows with the as-of ``fx_rate`` (1 if missing), its ``rate_date`` and ``amount_usd_asof``."""
    with_rates = with_rate_as_of(silver.drop("fx_rate"), rates, "transaction_date")
    return with_rates.fillna({"fx_rate": 1.0}).withColumn(
        "amount_usd_asof", convert("amount", "fx_rate")
    )


def monthly_revaluation(silver: DataFrame, rates: DataFrame) -> DataFrame:
    """Return each quoted currency's monthly USD volume as booked, at the as-of rate and at the latest rate."""
    comparable = convert_as_of(silver, rates).dropna(
        subset=["amount", "amount_usd", "rate_date"]
    )
    monthly_totals = comparable.groupBy("currency", "txn_year", "txn_month").agg(
        F.count("*").alias("txn_count"),
        total("amount_usd").alias("booked_usd"),
        total("amount_usd_asof").alias("asof_usd"),
        total("amount_usd_fx_adjusted").alias("latest_usd"),
    )
    return monthly_totals.withColumns(
        {
            "booking_gap_usd": difference("booked_usd", "asof_usd"),
            "revaluation_usd": difference("latest_usd", "asof_usd"),
        }
    )


def rate_coverage(silver: DataFrame, rates: DataFrame) -> DataFrame:
    """Count transactions with a same-day, carried-forward or missing rate, per non-USD currency.

    Transactions without a rate are converted at 1, so ``unquoted_booked_usd`` is misstated volume.
    Transactions are pre-aggregated by currency and day before the join to the rates.
    """
    non_usd_by_day = silver.filter("NOT currency <=> 'USD'").groupBy(
        "currency", "transaction_date"
    )
    daily_totals = non_usd_by_day.agg(
        F.count("*").alias("txns"), total("amount_usd").alias("booked_usd")
    )
    with_rates = with_rate_as_of(daily_totals, rates, "transaction_date")
    return (
        with_rates.withColumn("age", F.datediff("transaction_date", "rate_date"))
        .groupBy("currency")
        .agg(
            F.expr("sum(txns) AS txn_count"),
            F.expr("sum(IF(age = 0, txns, 0)) AS same_day_count"),
            F.expr("sum(IF(age > 0, txns, 0)) AS carried_count"),
            F.expr("sum(IF(age IS NULL, txns, 0)) AS unquoted_count"),
            F.expr("max(age) AS max_rate_age_days"),
            sum_or_zero("IF(age IS NULL, booked_usd, NULL)").alias(
                "unquoted_booked_usd"
            ),
        )
    )
