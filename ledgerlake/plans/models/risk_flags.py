"""Predict which transactions the ledger's screening will flag."""

from __future__ import annotations

import logging
from datetime import date

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ledgerlake.lake import Lake
from ledgerlake.plans.models import classifier
from ledgerlake.sources.scratch import materialize, temporary_folder

log = logging.getLogger(__name__)

MODEL_NAME = "model_risk_flag"

# Columns derived from the flag, such as the anomaly score, are excluded to avoid target leakage.
_NUMERIC_FEATURES = {
    "log_amount": "ln(1 + greatest(amount_usd, 0))",
    "amount_unknown": "INT(amount_usd IS NULL OR amount_usd < 0)",
    "at_night": "IF(txn_hour < 5, 1, 0)",
    "international": "IF(is_international = 1, 1, 0)",
}
_CATEGORICAL_FEATURES = (
    "channel",
    "status_clean",
    "customer_segment",
    "customer_risk_rating",
    "product_category",
)


def features(fact_df: DataFrame) -> DataFrame:
    numeric_exprs = (
        f"{expression} AS {name}" for name, expression in _NUMERIC_FEATURES.items()
    )
    return fact_df.selectExpr(
        "transaction_id",
        "transaction_date",
        "risk_flag",
        *numeric_exprs,
        *_CATEGORICAL_FEATURES,
    )


def train_and_test(
    lake: Lake, fact_df: DataFrame, split_date: date
) -> classifier.ClassificationMetrics:
    """Train on transactions before ``split_date``, save the model and publish ``gold_risk_flag_scores``.

    The scores and returned metrics cover the test set: transactions on or after ``split_date``.
    """
    table = lake.table("gold_risk_flag_scores")
    is_train = F.col("transaction_date") < split_date
    with temporary_folder(lake.spark) as temp_dir:
        labelled_df = materialize(
            features(
                fact_df.filter("transaction_date IS NOT NULL AND risk_flag IN (0, 1)")
            ),
            temp_dir,
        )
        model = classifier.fit(
            labelled_df.filter(is_train),
            "risk_flag",
            list(_NUMERIC_FEATURES),
            _CATEGORICAL_FEATURES,
        )
        model.store(lake.table(MODEL_NAME))
        table.replace(_score_transactions(model, labelled_df.filter(~is_train)))
    metrics = classifier.evaluate_predictions(
        table.read(), "risk_flag", "flag_probability"
    )
    log.info("risk flag model from %s on: %s", split_date, metrics)
    return metrics


def score_with_stored_model(lake: Lake, fact_df: DataFrame) -> DataFrame:
    """Predict the flag probability for new fact rows using the saved model."""
    return _score_transactions(
        classifier.Scorecard.load(lake.table(MODEL_NAME)), features(fact_df)
    )


def _score_transactions(
    model: classifier.Scorecard, features_df: DataFrame
) -> DataFrame:
    return features_df.select(
        "transaction_id", "risk_flag", model.probability().alias("flag_probability")
    )
