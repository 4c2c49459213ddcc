"""Point-in-time and change analysis queries over the SCD2 customer history."""

from __future__ import annotations

from datetime import date

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ledgerlake.functions.money import total
from ledgerlake.functions.rules import concat_matching_names
from ledgerlake.operators.history import (
    SCD_COLUMNS,
    validate_scd2_history,
    valid_on_sql,
)
from ledgerlake.operators.lookup import lookup_join
from ledgerlake.plans.customers.dimension import TRACKED_COLUMNS


def get_versions_as_of(customers: DataFrame, as_of_date: date) -> DataFrame:
    """Return the version of each customer that was valid on ``as_of_date``."""
    return customers.filter(valid_on_sql(f"DATE'{as_of_date}'"))


def summarize_export_changes(exports: DataFrame, customers: DataFrame) -> DataFrame:
    """Count new, changed, unchanged and absent customers per export, along with the resulting dimension size."""
    export_counts = exports.groupBy("snapshot_date").agg(
        F.count_distinct("customer_id").alias("present")
    )
    version_counts = customers.groupBy(
        F.col("scd_start_date").alias("snapshot_date")
    ).agg(
        F.expr("count_if(scd_version = 1) AS new_count"),
        F.expr("count_if(scd_version > 1) AS changed_count"),
    )
    per_export = export_counts.join(version_counts, "snapshot_date", "left").fillna(0)
    # An unpartitioned window is safe here because there is only one row per export date.
    cumulative_window = "OVER (ORDER BY snapshot_date)"
    return per_export.selectExpr(
        "snapshot_date",
        "new_count",
        "changed_count",
        "present - new_count - changed_count AS unchanged_count",
        f"sum(new_count) {cumulative_window} - present AS absent_count",
        f"sum(new_count + changed_count) {cumulative_window} AS total_records",
        f"sum(new_count) {cumulative_window} AS current_records",
    )


def build_version_timeline(customers: DataFrame) -> DataFrame:
    """Return each version with its duration and changed fields. Fails if the history has gaps or overlaps."""
    previous = F.expr(
        f"lag(struct({', '.join(TRACKED_COLUMNS)})) OVER (PARTITION BY customer_id ORDER BY scd_version)"
    )
    changed_fields = concat_matching_names(
        {name: f"NOT {name} <=> before.{name}" for name in TRACKED_COLUMNS}
    )
    with_previous = validate_scd2_history(customers, "customer_id").withColumn(
        "before", previous
    )
    return with_previous.select(
        "customer_id",
        "scd_version",
        "scd_start_date",
        "scd_end_date",
        "risk_rating",
        F.expr(
            "IF(is_current = 1, NULL, datediff(scd_end_date, scd_start_date)) AS days_valid"
        ),
        F.expr("before.risk_rating AS previous_risk_rating"),
        F.when(F.expr("scd_version > 1"), changed_fields).alias("changed_fields"),
    )


def build_rating_migration(customers: DataFrame, since: date) -> DataFrame:
    """Count customers by their risk rating as of ``since`` and their current rating."""
    rating = "coalesce(risk_rating, 'Unknown')"
    valid_at_start = valid_on_sql(f"DATE'{since}'")
    transitions = customers.groupBy("customer_id").agg(
        F.expr(f"max({rating}) FILTER (WHERE {valid_at_start}) AS from_rating"),
        F.expr(f"max({rating}) FILTER (WHERE is_current = 1) AS to_rating"),
    )
    cohort = transitions.filter("from_rating IS NOT NULL")
    counts = cohort.groupBy("from_rating", "to_rating").agg(
        F.count("*").alias("customer_count")
    )
    return counts.withColumn(
        "share",
        F.expr("customer_count / sum(customer_count) OVER (PARTITION BY from_rating)"),
    )


def join_customer_as_of(
    fact: DataFrame, customers: DataFrame, traffic: DataFrame | None = None
) -> DataFrame:
    """Enrich each fact row with the customer's segment and risk rating as of the transaction date."""
    versions = customers.select(
        "customer_id", "segment", "risk_rating", *SCD_COLUMNS
    ).drop("is_current")
    joined = lookup_join(
        fact,
        versions,
        ["customer_id"],
        "transaction_id",
        valid_on_sql("transaction_date"),
        traffic,
    )
    return joined.selectExpr(
        "transaction_id",
        "customer_id",
        "transaction_date",
        "amount_usd",
        "scd_version",
        "coalesce(segment, 'Unknown') AS segment_then",
        "coalesce(risk_rating, 'Unknown') AS risk_rating_then",
        "customer_risk_rating AS risk_rating_now",
    )


def summarize_unverified_activity(
    transactions: DataFrame, customers: DataFrame
) -> DataFrame:
    """Aggregate completed transactions by customer and KYC status, for statuses other than ``Verified``.

    Transactions are pre-aggregated by customer and day to avoid hot keys in the join.
    """
    completed = transactions.filter("is_completed = 1").groupBy(
        "customer_id", "transaction_date"
    )
    daily_totals = completed.agg(
        F.count("*").alias("txn_count"), total("amount_usd").alias("volume_usd")
    )
    versions = customers.selectExpr(
        "customer_id",
        "kyc_status",
        "scd_start_date",
        "scd_end_date",
        "max(IF(is_current = 1, kyc_status, NULL)) OVER (PARTITION BY customer_id) AS current_kyc_status",
    )
    unverified = versions.filter("NOT kyc_status <=> 'Verified'")
    matched = daily_totals.join(unverified, "customer_id").filter(
        valid_on_sql("transaction_date")
    )
    return matched.groupBy("customer_id", "kyc_status").agg(
        F.sum("txn_count").alias("txn_count"),
        total("volume_usd").alias("volume_usd"),
        F.min("transaction_date").alias("first_date"),
        F.max("transaction_date").alias("last_date"),
        F.max("current_kyc_status").alias("current_kyc_status"),
    )
