"""Churn model that predicts which customers will make no transactions in the next 90 days."""

from __future__ import annotations

import logging
from collections.abc import Sequence
from datetime import date, timedelta

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ledgerlake.lake import Lake
from ledgerlake.plans.models import classifier
from ledgerlake.sources.scratch import materialize, temporary_folder

log = logging.getLogger(__name__)

HORIZON_DAYS = 90

# Training snapshots are taken this many days before the cutoff. Each lag is at least the
# prediction horizon, so every training label is known by the cutoff.
TRAINING_LAGS = (90, 120, 150)

_FEATURES = {
    "recency": "ln(1 + idle_days)",
    "idle_share": "idle_days / (1 + tenure_days)",
    "activity_30d": "ln(1 + days_30)",
    "activity_90d": "ln(1 + days_90)",
    "pace": "ln(active_days / (30 + tenure_days))",
    "missed_days": "ln(1 + idle_days * active_days / (30 + tenure_days - idle_days))",
}


def build_customer_snapshots(fact: DataFrame, cutoffs: Sequence[date]) -> DataFrame:
    """Build point-in-time features and a forward-looking ``churned`` label per cutoff and customer seen by then."""
    active_days = (
        fact.select("customer_id", "transaction_date")
        .filter("transaction_date IS NOT NULL")
        .distinct()
    )
    cutoff_literals = ", ".join(f"DATE'{cutoff}'" for cutoff in cutoffs)
    activity = active_days.selectExpr(
        "*", f"explode(array({cutoff_literals})) AS cut_off"
    )
    activity = activity.withColumn("age", F.datediff("cut_off", "transaction_date"))
    customer_stats = activity.groupBy("customer_id", "cut_off").agg(
        F.expr(f"INT(count_if(age >= -{HORIZON_DAYS} AND age < 0) = 0) AS churned"),
        F.expr("min(IF(age >= 0, age, NULL)) AS idle_days"),
        F.expr("max(age) AS tenure_days"),
        F.expr("count_if(age >= 0) AS active_days"),
        F.expr("count_if(age >= 0 AND age < 30) AS days_30"),
        F.expr("count_if(age >= 0 AND age < 90) AS days_90"),
    )
    feature_exprs = (
        f"{expression} AS {name}" for name, expression in _FEATURES.items()
    )
    return customer_stats.filter("active_days > 0").selectExpr(
        "customer_id", "cut_off", "churned", *feature_exprs
    )


def train_and_evaluate(
    lake: Lake, fact: DataFrame, cutoff: date
) -> classifier.ClassificationMetrics:
    """Train the model, publish ``gold_churn_scores`` as of ``cutoff`` and return metrics against actual churn."""
    cutoffs = [cutoff, *(cutoff - timedelta(days=lag) for lag in TRAINING_LAGS)]
    table = lake.table("gold_churn_scores")
    with temporary_folder(lake.spark) as temp_dir:
        snapshots = materialize(build_customer_snapshots(fact, cutoffs), temp_dir)
        model = classifier.fit(
            snapshots.filter(F.col("cut_off") < cutoff), "churned", list(_FEATURES)
        )
        holdout = snapshots.filter(F.col("cut_off") == cutoff)
        table.replace(
            holdout.select(
                "customer_id", "churned", model.probability().alias("churn_probability")
            )
        )
    metrics = classifier.evaluate_predictions(
        table.read(), "churned", "churn_probability"
    )
    log.info("churn model as of %s: %s", cutoff, metrics)
    return metrics
