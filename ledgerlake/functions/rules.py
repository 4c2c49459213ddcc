"""The bank's business rules: statuses, amount bands, anomaly scores and risk levels."""

from __future__ import annotations

from collections.abc import Mapping, Sequence

from pyspark.sql import Column
from pyspark.sql import functions as F

# Valid statuses for the ledger and the live stream. Live payments can't be reversed.
LEDGER_STATUSES = ("COMPLETED", "FAILED", "PENDING", "REVERSED")
LIVE_STATUSES = ("COMPLETED", "FAILED", "PENDING")

# Exclusive upper bound of each amount band in USD; everything else is large.
AMOUNT_BANDS = {"micro": 1_000, "small": 10_000, "medium": 100_000}

# USD thresholds above which a ledger transaction is suspicious, or a live one is high or critical severity.
SUSPICIOUS_USD = 100_000
HIGH_USD = 50_000
CRITICAL_USD = 70_000

# Anomaly score weights, and the minimum score at which a live payment triggers an alert.
FLAG_WEIGHT = 0.5
AMOUNT_WEIGHT = 0.4
INTERNATIONAL_WEIGHT = 0.1
ALERT_SCORE_THRESHOLD = 0.5

# Exclusive lower bound of each risk level, by USD volume or by percentage of flagged transactions.
VOLUME_LEVELS = {"HIGH": 100_000, "MEDIUM": 50_000}
FLAG_RATE_LEVELS = {"CRITICAL": 10, "HIGH": 5}


def flag(condition: str) -> Column:
    """Return 1 if the condition is true, 0 if it is false or null."""
    return F.expr(f"IF({condition}, 1, 0)")


def level(value: str, thresholds: Mapping[str, float]) -> Column:
    """Return the first level whose threshold the value exceeds, else ``LOW``."""
    cases = " ".join(
        f"WHEN {value} > {threshold} THEN '{name}'"
        for name, threshold in thresholds.items()
    )
    return F.expr(f"CASE {cases} ELSE 'LOW' END")


def concat_matching_names(conditions: Mapping[str, str]) -> Column:
    """Return the names whose conditions are true, in order, as a comma-separated string."""
    name_exprs = ", ".join(
        f"IF({condition}, '{name}', NULL)" for name, condition in conditions.items()
    )
    return F.expr(f"concat_ws(',', {name_exprs})")


def normalize_status(status: str, valid_statuses: Sequence[str]) -> Column:
    """Return the uppercased status if valid, else ``UNKNOWN``. Surrounding whitespace makes it invalid."""
    in_list = ", ".join(f"'{name}'" for name in valid_statuses)
    return F.expr(f"IF(upper({status}) IN ({in_list}), upper({status}), 'UNKNOWN')")


def outcome_flags(status_clean: str) -> dict[str, Column]:
    """Build the ``is_completed`` and ``is_failed`` columns."""
    return {
        "is_completed": flag(f"{status_clean} = 'COMPLETED'"),
        "is_failed": flag(f"{status_clean} = 'FAILED'"),
    }


def amount_band(amount_usd: str) -> Column:
    """Return the amount's band. Null amounts are classified as large so that they aren't overlooked."""
    cases = " ".join(
        f"WHEN {amount_usd} < {upper_bound} THEN '{name}'"
        for name, upper_bound in AMOUNT_BANDS.items()
    )
    return F.expr(f"CASE {cases} ELSE 'large' END")


def ledger_anomaly_score(risk_flag: str, band: str) -> Column:
    """Compute the batch anomaly score from the risk flag and amount band; null if the flag is null."""
    return F.expr(
        f"DOUBLE({risk_flag} * {FLAG_WEIGHT} + IF({band} = 'large', {AMOUNT_WEIGHT}, 0))"
    )


def ledger_suspicious_flag(risk_flag: str, amount_usd: str) -> Column:
    """Return 1 if a ledger transaction is flagged or exceeds ``SUSPICIOUS_USD``, else 0."""
    return flag(f"{risk_flag} = 1 OR {amount_usd} > {SUSPICIOUS_USD}")


def composite_score(risk_flag: str, amount_usd: str, is_international: str) -> Column:
    """Compute the streaming score from the risk, high-amount and international indicators; never null."""
    return F.expr(
        f"DOUBLE(coalesce({risk_flag}, 0) * {FLAG_WEIGHT}"
        f" + IF({amount_usd} > {HIGH_USD}, {AMOUNT_WEIGHT}, 0)"
        f" + IF({is_international} = 1, {INTERNATIONAL_WEIGHT}, 0))"
    )


def alert_flag(score: str) -> Column:
    """Return 1 if the composite score meets the alert threshold, else 0."""
    return flag(f"{score} >= {ALERT_SCORE_THRESHOLD}")


def alert_severity(amount_usd: str, score: str) -> Column:
    """Classify alert severity by amount first, then by composite score."""
    return F.expr(
        f"CASE WHEN {amount_usd} > {CRITICAL_USD} THEN 'CRITICAL' WHEN {amount_usd} > {HIGH_USD} THEN 'HIGH'"
        f" WHEN {score} >= {ALERT_SCORE_THRESHOLD} THEN 'MEDIUM' ELSE 'LOW' END"
    )
