"""Normalization and scoring of payment events, for both streaming and batch DataFrames."""

from __future__ import annotations

from datetime import date

from pyspark.sql import DataFrame

from ledgerlake.functions import rules
from ledgerlake.functions.parsing import normalize_code, read_event_time

ALERT_COLUMNS = (
    "event_id",
    "customer_id",
    "product_id",
    "amount_usd",
    "currency",
    "channel",
    "ip_country",
    "risk_flag",
    "anomaly_score",
    "alert_severity",
    "status_clean",
    "event_ts",
)


def score(events: DataFrame) -> DataFrame:
    """Normalize currency and status, and add the anomaly score, alert flag, severity and outcome flags."""
    scored_events = events.withColumns(
        {
            "currency": normalize_code("currency"),
            "status_clean": rules.normalize_status("status", rules.LIVE_STATUSES),
            "anomaly_score": rules.composite_score(
                "risk_flag", "amount_usd", "is_international"
            ),
        }
    )
    return scored_events.withColumns(
        {
            "is_suspicious": rules.alert_flag("anomaly_score"),
            "alert_severity": rules.alert_severity("amount_usd", "anomaly_score"),
            **rules.outcome_flags("status_clean"),
        }
    )


def to_silver(events: DataFrame, batch_date: date) -> DataFrame:
    """Score events and add the audit columns for the silver stream table."""
    return score(events).selectExpr(
        "*",
        f"'{batch_date}' AS stream_batch_date",
        "'streaming' AS source_layer",
        "current_timestamp() AS stream_processed_ts",
    )


def to_alerts(scored_events: DataFrame) -> DataFrame:
    """Filter to suspicious events and select the columns analysts need for triage."""
    return scored_events.filter("is_suspicious = 1").selectExpr(
        *ALERT_COLUMNS, "current_timestamp() AS stream_processed_ts"
    )


def parse_event_times(events: DataFrame) -> DataFrame:
    """Parse ``event_ts`` into ``event_time``, dropping events with a missing or invalid timestamp."""
    return events.withColumn("event_time", read_event_time("event_ts")).filter(
        "event_time IS NOT NULL"
    )
